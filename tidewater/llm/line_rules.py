"""Line-first cleaning: every line is judged on its own, and a document that loses too much of
its text with the failed lines is rejected. Built from column expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.corpus import corpus_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# The end of a sentence, with quotes and brackets that close after it; or no words at all.
SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]*\s*\z|^\s*\z"""
# Phrases that mark a line as page furniture rather than content, matched without case.
NAVIGATION = ["click here", "read more", "sign in", "log in", "subscribe", "share this", "next page", "previous page", "back to top"]
BOILERPLATE = ["all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service", "javascript", "lorem ipsum"]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs without ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in ``words``.

    Windows are hashed to 64 bits and sorted; neighbours with equal hashes are repeats. Their
    positions, sorted again, add up to the words covered.
    """
    n = F.size(words)

    def covered(starts: Column) -> Column:
        following = F.concat(F.slice(starts, F.lit(2), F.greatest(F.size(starts) - 1, F.lit(0))), F.array(F.lit(2**31 - 8)))
        return F.aggregate(F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(3))), F.lit(0), lambda s, x: s + x)

    def starts_of_repeats(windows: Column) -> Column:
        """``windows``: sorted (hash, position); keeps positions whose hash has an equal neighbour."""
        size = F.size(windows)
        nothing = F.array(F.lit(None).cast("struct<h: bigint, i: int>"))
        before = F.concat(nothing, F.slice(windows, F.lit(1), size - 1))
        after = F.concat(F.slice(windows, F.lit(2), size - 1), nothing)
        kept = F.filter(F.arrays_zip(windows.alias("w"), before.alias("b"), after.alias("a")),
                        lambda z: F.coalesce(z["w"]["h"] == z["b"]["h"], F.lit(False)) | F.coalesce(z["w"]["h"] == z["a"]["h"], F.lit(False)))
        return F.array_sort(F.transform(kept, lambda z: z["w"]["i"]))

    def count(hashes: Column) -> Column:
        windows = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(windows, starts_of_repeats), covered))

    threes = F.arrays_zip(F.slice(words, F.lit(1), n - 2), F.slice(words, F.lit(2), n - 2), F.slice(words, F.lit(3), n - 2))
    return F.when(n < 4, F.lit(0)).otherwise(let(F.transform(threes, lambda z: F.xxhash64(z)), count))


def line_fails(line: Column, most_symbols: float, most_caps: float) -> Column:
    """Whether a line with words breaks a rule: no punctuation that ends a sentence at its end
    (menus, lists of keywords, cut-off teasers), too many symbols for its length (table rows,
    markup), mostly capitals, or a navigation or boilerplate phrase in a short line."""
    length = F.length(line)
    symbols = length - F.length(F.translate(line, SYMBOLS, ""))
    capitals = length - F.length(F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    phrase = "(?i)" + "|".join(NAVIGATION + BOILERPLATE)
    return ((symbols > most_symbols * length) | (capitals > most_caps * length) | ((length < 200) & line.rlike(phrase))
            | ~line.rlike(SENTENCE_END))


def without_repeats(lines: Column, heading: int) -> Column:
    """``lines`` without later copies of lines longer than ``heading`` characters. Shorter lines
    are told apart by their position, so that one hashed pass finds the copies."""
    marked = F.transform(lines, lambda x, i: F.concat(F.when(F.length(x) > heading, "").otherwise(i.cast("string")), F.lit("\n"), x))
    return F.transform(F.array_distinct(marked), lambda x: F.substring_index(x, "\n", -1))


def clean_lines(docs: DataFrame, most_symbols: float = 0.1, most_caps: float = 0.4, least_kept: float = 0.5,
                least_words: int = 50, most_repeated: float = 0.5, heading: int = 40) -> DataFrame:
    """``docs`` with ``clean_text`` and the figures behind the verdict in ``kept``.

    Lines that fail a rule of ``line_fails`` go, as do repeats of earlier lines of more than
    ``heading`` characters; shorter lines without words stay as they are. A document is kept if it has
    ``least_words`` words, no more than ``most_repeated`` of them in repeated three-word
    windows, and if ``least_kept`` of its characters survive. A null text counts as empty and
    is rejected. Existing columns of the new names are replaced.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.split(text, "\n")
    kept_lines = F.filter(lines, lambda x: ~line_fails(x, most_symbols, most_caps))
    spoken = let(F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    figures = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    symbols = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")
    gathered = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    out = docs.withColumns({"clean_text": F.array_join(without_repeats(kept_lines, heading), "\n"), gathered: figures,
                            "n_symbols": symbols, "n_dup_lines": spoken.cast("long")})
    out = out.withColumns({c: F.col(f"{gathered}.{c}") for c in ("n_words", "word_chars", "n_repeat_words")}).drop(gathered)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    survived = F.length("clean_text") >= least_kept * F.length(F.coalesce("text", F.lit("")))
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & survived)


def document_line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition figures of every document and whether it is kept."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
