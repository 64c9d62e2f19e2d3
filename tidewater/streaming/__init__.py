"""Structured Streaming forms of the jobs. Each takes a streaming DataFrame (from files,
topics or tables) and returns a streaming DataFrame or starts a query with a checkpoint,
so a restarted query resumes where it stopped."""
