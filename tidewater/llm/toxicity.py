"""Toxic passages as maximum-scoring segments of token log-odds.

Token log-odds come from labelled documents with an informative Dirichlet prior. Every other
token costs a little, so a passage scores high only where telling tokens stand close together.
How high a clean text scores by chance follows an extreme-value law whose parameters are
fitted on clean labelled documents; each passage's chance under that law is its evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.corpus import corpus_table, with_computed

TOKEN = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6, 7)


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall(text.lower()) if text else []


def forms(token: str) -> list[str]:
    """The token and its stems, which carry over to endings never seen in a labelled text."""
    return [token, *(f"{token[:n]}*" for n in STEM_LENGTHS if n < len(token))]


def segments(scores: list[tuple[int, float]], step_cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first token, last token, score)`` in one pass.

    ``scores`` holds the positions and positive scores of telling tokens; every other token
    costs ``step_cost``. Each segment knows the last one before it that starts at a lower running
    total, so those in between are passed over once and the time grows with the telling tokens.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, last lower start
    total, before_at = 0.0, -1
    for at, score in scores:
        total -= step_cost * (at - before_at - 1)
        first, before, lower = at, total, len(found) - 1
        total += score
        before_at = at
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            first, _, before, _, lower_still = found[lower]
            del found[lower:]
            lower = lower_still
        found.append((first, at, before, total, lower))
    return [(a, b, right - left) for a, b, left, right, _ in found]


@dataclass
class ToxicityModel:
    """Log-odds of telling tokens, the extreme-value law of clean texts, and the calibration of
    evidence to a probability."""

    log_odds: dict[str, float]
    step_cost: float
    significance: float
    decay: float = 1.0
    rate: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of tokens and all scoring segments of a text."""
        words = tokens(text)
        known = self.log_odds
        telling = {w: max(found) for w in set(words) if (found := [known[f] for f in forms(w) if f in known])}
        return len(words), segments([(i, telling[w]) for i, w in enumerate(words) if w in telling], self.step_cost)

    def chance(self, score: float, n: int) -> float:
        """How likely a clean text of ``n`` tokens has a segment of this score or more."""
        return -math.expm1(-self.rate * max(n, 1) * math.exp(-self.decay * score))

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The significant passages and their summed evidence, minus the log of each chance."""
        n, found = self.passages(text)
        chances = [(p, max(self.chance(p[2], n), 1e-300)) for p in found]
        telling = [(p, c) for p, c in chances if c <= self.significance]
        return -sum(math.log(c) for _, c in telling), [p for p, _ in telling]

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(evidence))))


def extreme_value_fit(scores: np.ndarray, lengths: np.ndarray) -> tuple[float, float]:
    """Decay and rate of the highest-segment law by maximum likelihood; texts without any
    telling token count as scoring zero."""
    def gap(decay):
        weight = lengths * np.exp(-decay * scores)
        return 1 / decay - scores.mean() + (weight * scores).sum() / weight.sum()

    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if gap(middle) > 0 else (low, middle)
    return low, len(scores) / (lengths * np.exp(-low * scores)).sum()


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[float, float]:
    """Intercept and slope by Newton's method."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2) * 1e-2
        beta += np.linalg.solve(hessian, design.T @ (y - p) - ridge * 1e-2 * beta)
    return float(beta[0]), float(beta[1])


def token_log_odds(labelled: DataFrame, prior_texts: float, least_z: float, most_tokens: int) -> dict[str, float]:
    """Tokens and stems that are telling for label 1, with their log-odds.

    A token counts once per text. It is telling if the signed root of its likelihood ratio,
    against equal shares in both labels, reaches ``least_z``. The Dirichlet prior adds
    ``prior_texts`` texts that hold the token, shared out as the labels are, which pulls rare
    tokens to zero. At most ``most_tokens`` strongest tokens return.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                counts[label].update({f for w in set(tokens(text)) for f in forms(w)})
            words = [*counts[0].keys() | counts[1].keys()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)],
                names=["token", "clean", "toxic"])

    sizes = labelled.agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")).first()
    if not sizes.clean or not sizes.toxic:
        return {}
    counts = labelled.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        counted, "token string, clean long, toxic long").groupBy("token").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = {"toxic": sizes.toxic / (sizes.clean + sizes.toxic), "clean": sizes.clean / (sizes.clean + sizes.toxic)}
    both = F.col("clean") + F.col("toxic")

    def log_rate(side):
        return F.log((F.col(side) + prior_texts * share[side]) / (sizes[side] + prior_texts))

    def surprise(side):
        return F.when(F.col(side) > 0, F.col(side) * F.log(F.col(side) / (both * share[side]))).otherwise(0.0)

    strength = surprise("toxic") + surprise("clean")
    telling = counts.filter((F.col("toxic") > both * share["toxic"]) & (2 * strength >= least_z ** 2))
    rows = telling.select("token", (log_rate("toxic") - log_rate("clean")).alias("odds"), strength.alias("strength"))
    return {r.token: r.odds for r in rows.orderBy(F.desc("strength"), "token").limit(most_tokens).collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, prior_texts: float = 1.0,
                 least_z: float = 6.5, most_tokens: int = 20_000, step_cost: float = 0.02,
                 significance: float = 0.05) -> ToxicityModel:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, label)``, label 1 for toxic texts.

    At most ``most_rows`` labels are used, chosen by a hash of their id; copies of a text count
    once. Rows without an id or a label are ignored. Without rows of both labels every text gets
    the same score.
    """
    chosen = labels.filter("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).persist()
    model = ToxicityModel(token_log_odds(sample, prior_texts, least_z, most_tokens), step_cost, significance)

    def highest(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [model.passages(t) for t in batch.column("text").to_pylist()]
        return [pa.array([n for n, _ in rows], pa.int64()),
                pa.array([max((s for _, _, s in found), default=0.0) for _, found in rows], pa.float64())]

    clean = with_computed(sample.filter("label = 0").select("text"), "n long, score double", highest).select("n", "score").toPandas()
    if model.log_odds and len(clean):
        model.decay, model.rate = extreme_value_fit(clean.score.to_numpy(), np.maximum(clean.n.to_numpy(), 1))

    def gathered(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([model.evidence(t)[0] for t in batch.column("text").to_pylist()], pa.float64())]

    seen = with_computed(sample.select("text", "label"), "evidence double", gathered).select("label", "evidence").toPandas()
    if len(seen):
        model.intercept, model.slope = logistic_fit(np.log1p(seen.evidence.to_numpy()), seen.label.to_numpy(dtype=float))
    sample.unpersist()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic, and ``passages``, its
    significant passages as token ranges. Null and empty texts have no passages and get the
    score of a text without evidence. Existing columns of these names are replaced."""
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [model.evidence(t) for t in batch.column("text").to_pylist()]
        found = [[{"first": a, "last": b, "score": s} for a, b, s in p] for _, p in rows]
        return [pa.array(model.probability(np.array([e for e, _ in rows], dtype=float))), pa.array(found, kind)]

    return with_computed(docs, "score double, passages array<struct<first: int, last: int, score: double>>", score)


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents, by a hash of the id, is never
    learned from and shows how well the scores hold on new texts."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    labels = corpus_table(spark, base, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
