import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.packing import WordTokens, document_sequences, packed_sequences, write_length_buckets

END = 2


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def whole_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [END]


ODD = [None, "", " \n\t", "It's a test, isn't it?! Well...done", "A,B.c 12,5. é, É. é, ΑΣ, ΟΔΟΣ. ǅ İ", "x y ź ́a",
       "<|endoftext|> and <|startoftext|>.", "日本語。中文, 한국어", "a" * 5000 + ",", "..., !!. a.. 's 't", "\x00\x1c\x85 b\x0bc\x0cd"]


def test_words_give_the_ids_of_whole_texts(tokenizer_file, whole_ids):
    ids, counts = WordTokens(tokenizer_file).encode(pa.array([t or "" for t in ODD]), END)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [whole_ids(t) for t in ODD]


def check(pieces, wanted, longest):
    """Each document's pieces hold its ids exactly once, one sequence a piece, no padding."""
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length <= longest and p.length & (p.length - 1) == 0 for p in pieces)
    found = {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(found.setdefault(p.doc_id, [])) == p.start
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length
        found[p.doc_id] += ids
    assert found == wanted and all(p.doc_tokens == len(wanted[p.doc_id]) for p in pieces)


def test_pieces_hold_every_token_once(spark, documents, tokenizer_file, whole_ids):
    texts = ODD + ["word " * n for n in (6, 7, 8, 31, 32, 33, 100)]
    docs = documents(texts).withColumn("tokens", F.lit("another column")).withColumn("length", F.lit(1))
    pieces = packed_sequences(docs, tokenizer_file, END, longest=16).collect()
    check(pieces, {i: whole_ids(t) for i, t in enumerate(texts)}, 16)
    assert packed_sequences(docs.limit(0), tokenizer_file, END).count() == 0


def test_repeated_rows_are_packed_each(documents, tokenizer_file):
    pieces = packed_sequences(documents([(1, "a b c"), (1, "a b c"), (None, "d")]), tokenizer_file, END).collect()
    assert sorted((p.doc_id or 0, p.length) for p in pieces) == [(0, 2), (1, 4), (1, 4)]
    assert len({p.sequence_id for p in pieces}) == 3


def test_buckets_hold_one_length_each(spark, documents, tokenizer_file, tmp_path):
    write_length_buckets(packed_sequences(documents(["a b c d", "a b", ""]), tokenizer_file, END), str(tmp_path / "out"))
    assert sorted(p.name for p in (tmp_path / "out").iterdir() if p.is_dir()) == ["length=1", "length=2", "length=4"]


def test_table(spark, corpus, whole_ids):
    got = {(r.doc_id, r.start): r for r in document_sequences(spark, corpus).collect()}
    n = 0
    for doc in spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect():
        ids, start = whole_ids(doc.text), 0
        while start < len(ids):
            r = got[doc.doc_id, start]
            assert r.ids_crc32 == zlib.crc32(np.array(ids[start:start + r.length], "<u4").tobytes())
            assert (r.doc_tokens, r.offset) == (len(ids), 0)
            start, n = start + r.length, n + 1
    assert n == len(got)
