"""Column expressions shared by the jobs and the functions registered for SQL use."""
