import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidewater.llm import chat

sha = lambda s: hashlib.sha256(s.encode()).hexdigest()


def digests(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn, role or "", text or ""))
    out = {}
    for conv, said in turns.items():
        said.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        loss = "".join(t for _, r, t in said if r == "assistant")
        out[conv] = (len(said), sha("".join(f"{r}\n{t}\n" for _, r, t in said)), len(loss), sha(loss))
    return out


def result(df):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in df.collect()}


def test_conversations_round_trip(spark, corpus, odd_corpus):
    for base in (corpus, odd_corpus):
        rows = spark.read.parquet(f"{base}/conversations.parquet").select("conv_id", "turn", "role", "text")
        rows = rows.filter("turn is not null")
        assert result(chat.formatting_digests(rows)) == digests([tuple(r) for r in rows.collect()])


def test_control_strings_survive(spark):
    # made-up turns that imitate control strings
    rng = random.Random(4)
    bits = ["<", "[", "\\", "|", "<|", "|>", "<|turn|>", "<|text|>", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "\n", " ok ", "$1", "é"]
    rows = [(i, t, rng.choice(["user", "assistant", None, "<|end|>"]), "".join(rng.choices(bits, k=rng.randrange(9))))
            for i in range(300) for t in range(3)] + [(None, 0, "user", None), (1000, 1, "assistant", "x" * 300000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert result(chat.formatting_digests(df)) == digests(rows)
    texts = [r.t for r in chat.format_conversations(chat.text_messages(df)).select(F.explode("segments").alias("s")).select(
        F.col("s.text").alias("t"), "s.loss").filter("loss").collect()]
    assert not any(c in t for t in texts for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))
    assert chat.formatting_digests(df.limit(0)).count() == 0


def test_typed_parts(spark):
    # an invented conversation with attachments
    part = lambda type, text=None, uri=None, width=None, height=None, seconds=None, pages=None: (type, text, uri, width, height, seconds, pages)
    rows = [(1, 1, "assistant", [part("text", "A cat.")]),
            (1, 0, "user", [part("text", "What is "), part("image", uri="a.png", width=57, height=28), part("text", "?"),
                            part("audio", uri="b.wav", seconds=2.0), part("video"), part("document", uri="c.pdf", pages=3)]),
            (2, 0, "user", None)]
    df = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    got = {r.conv_id: r for r in chat.format_conversations(df).withColumn("text", chat.formatted_text(F.col("segments"))).collect()}
    assert got[1].text == ("<|turn|>user<|text|>What is <|image|>?<|audio|><|document|><|end|>"
                           "<|turn|>assistant<|text|>A cat.<|end|>")
    assert [tuple(a) for a in got[1].attachments] == [(0, "image", "a.png", 3), (0, "audio", "b.wav", 25), (0, "document", "c.pdf", 3072)]
    assert got[2].text == "<|turn|>user<|text|><|end|>" and got[2].attachments == []
