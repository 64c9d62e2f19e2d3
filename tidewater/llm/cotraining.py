"""Quality scores by co-training two views of a document.

The content view sees the text's bytes; the metadata view sees source, language, size and
layout. Each view labels the unlabelled documents it is sure of for the other view, over a few
rounds. Both are then calibrated and combined on labelled documents kept back from training.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.corpus import corpus_table, with_computed

BIGRAM_BINS = 256
HASH_BINS = 32
COLUMNS = ("text", "lang", "source", "n_chars")


def content_features(text: str | None) -> np.ndarray:
    """Shares of hashed byte pairs, and how far the words repeat."""
    raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint16)
    pairs = np.bincount((raw[:-1] * 167 + raw[1:] * 13) % BIGRAM_BINS, minlength=BIGRAM_BINS) if len(raw) > 1 else np.zeros(BIGRAM_BINS)
    words = (text or "").split()
    new = len(set(words)) / len(words) if words else 1.0
    expected = 1.0 if not words else len(words) ** -0.25
    again = sum(map(str.__eq__, words, words[1:])) / len(words) if words else 0.0
    return np.concatenate([np.sqrt(pairs / max(1, len(raw))), [new, new - expected, again]])


def metadata_features(text: str | None, lang: str | None, source: str | None, n_chars: float | None) -> np.ndarray:
    """Hashed source and language, size, and the shape of the lines."""
    bins = np.zeros(2 * HASH_BINS)
    bins[zlib.crc32((source or "").encode()) % HASH_BINS] = 1
    bins[HASH_BINS + zlib.crc32((lang or "").encode()) % HASH_BINS] = 1
    n = n_chars if n_chars is not None and n_chars == n_chars and n_chars >= 0 else len(text or "")
    lines = [len(x) for x in (text or "").split("\n")]
    mean = sum(lines) / len(lines)
    shape = [np.log1p(n), np.log1p(len(lines)), np.log1p(mean), np.log1p(max(lines)), (text or "").count(" ") / max(1, len(text or ""))]
    return np.concatenate([bins, shape])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the last coefficient is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(x)) if weight is None else weight
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (weight * (y - p)) - penalty * beta)
        beta += step
        if np.abs(step).max() < 1e-4:
            break
    return beta


@dataclass
class View:
    """One view's standardisation and classifier."""

    mean: np.ndarray
    scale: np.ndarray
    beta: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.beta[:-1] + self.beta[-1], -30, 30)


@dataclass
class QualityModel:
    content: View
    metadata: View
    combine: np.ndarray  # weights of both views' logits, and the intercept

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        both = np.column_stack([self.content.logit(content), self.metadata.logit(metadata)])
        return 1 / (1 + np.exp(-(both @ self.combine[:-1] + self.combine[-1])))


def co_train(labelled: tuple[np.ndarray, np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray],
             rounds: int, sure: float, share: float) -> QualityModel:
    """Train both views on ``labelled (content, metadata, label)`` and ``unlabelled`` features.

    Each round a view passes on its surest predictions, of probability ``sure`` or more, at most
    ``share`` of the unlabelled rows and in the labels' proportions. Every fourth labelled row is
    kept for calibration.
    """
    kept_back = np.arange(len(labelled[2])) % 4 == 3
    y = labelled[2][~kept_back].astype(float)
    taught = [np.full(len(unlabelled[0]), np.nan) for _ in range(2)]  # pseudo-labels each view received
    views: list[View] = []
    for _ in range(rounds + 1):
        views = []
        for v in range(2):
            known = ~np.isnan(taught[v])
            x = np.concatenate([labelled[v][~kept_back], unlabelled[v][known]])
            target = np.concatenate([y, taught[v][known]])
            weight = np.concatenate([np.ones(len(y)), np.full(known.sum(), 0.5)])
            mean, scale = x.mean(0), x.std(0) + 1e-3
            views.append(View(mean, scale, fit_logistic((x - mean) / scale, target, weight)))
        for v in range(2):
            p = 1 / (1 + np.exp(-views[v].logit(unlabelled[v])))
            for label, sureness, part in ((1.0, p, y.mean()), (0.0, 1 - p, 1 - y.mean())):
                most = int(share * part * len(p))
                best = np.argsort(-sureness, kind="stable")[:most]
                taught[1 - v][best[sureness[best] >= sure]] = label
    logits = np.column_stack([views[v].logit(labelled[v][kept_back]) for v in range(2)])
    return QualityModel(*views, fit_logistic(logits, labelled[2][kept_back].astype(float), ridge=0.1))


def _features(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    content = [content_features(t) for t in rows.text]
    metadata = [metadata_features(*r) for r in zip(*(rows[c] for c in COLUMNS))]
    return (np.array(content).reshape(-1, BIGRAM_BINS + 3), np.array(metadata).reshape(-1, 2 * HASH_BINS + 5))


def _columns(batch: pa.RecordBatch) -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series(batch.column(c).to_pylist(), dtype=object) for c in COLUMNS})


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 8_000, most_unlabelled: int = 8_000,
                rounds: int = 3, sure: float = 0.95, share: float = 0.25) -> QualityModel | None:
    """Co-train on ``labels (doc_id, label)``, label 1 for good documents.

    Uses at most ``most_labelled`` labelled and ``most_unlabelled`` other documents, chosen by a
    hash of the id; only their features reach the driver. None if one of the labels is missing.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.filter("label in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
    chosen = known.select("doc_id", F.col("label").cast("int").alias("label")).orderBy(*order).limit(most_labelled)
    others = docs.select("doc_id").filter("doc_id is not null").join(known.select("doc_id"), "doc_id", "left_anti").orderBy(*order).limit(most_unlabelled)
    picked = chosen.unionByName(others.withColumn("label", F.lit(-1))).persist()

    def gather(batch: pa.RecordBatch) -> list[pa.Array]:
        content, metadata = _features(_columns(batch))
        return [pa.array([r.astype(np.float32).tobytes() for r in x], pa.binary()) for x in (content, metadata)]

    rows = docs.select("doc_id", *COLUMNS).join(F.broadcast(picked), "doc_id")
    got = with_computed(rows, "content binary, metadata binary", gather).select("doc_id", "label", "content", "metadata").toPandas()
    picked.unpersist()
    got = got.sort_values(["label", "doc_id", "content"], key=lambda c: c if c.name != "doc_id" else c.map(lambda i: zlib.crc32(str(i).encode())))
    read = lambda part, c: np.frombuffer(b"".join(part[c]), np.float32).reshape(len(part), -1).astype(float)
    seen, unseen = got[got.label >= 0], got[got.label < 0]
    if seen.label.nunique() < 2:
        return None
    seen = seen.sample(frac=1, random_state=0)
    pool = tuple(read(unseen, c) if len(unseen) else np.empty((0, n)) for c, n in (("content", BIGRAM_BINS + 3), ("metadata", 2 * HASH_BINS + 5)))
    return co_train((read(seen, "content"), read(seen, "metadata"), seen.label.to_numpy()), pool, rounds, sure, share)


def quality_score(model: QualityModel | None) -> Column:
    """The probability that a row's document is good, from its text, lang, source and n_chars."""
    def score(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.Series:
        if model is None or not len(text):
            return pd.Series(np.ones(len(text)))
        return pd.Series(model.score(*_features(pd.DataFrame({"text": text, "lang": lang, "source": source, "n_chars": n_chars}))))
    return F.pandas_udf(score, "double")(*COLUMNS)


def score_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.5, **fit: float) -> DataFrame:
    """``docs`` with ``quality``, the probability that the document is good, and ``kept``.

    Null columns count as empty, a missing ``n_chars`` as the text's length. If the labels don't
    hold both good and bad documents, every document scores 1. Repeated rows score alike;
    existing columns of the new names are replaced.
    """
    model = fit_quality(docs, labels, **fit)
    return docs.withColumn("quality", quality_score(model)).withColumn("kept", F.col("quality") >= least_score)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    labels = corpus_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(corpus_table(spark, base, "documents"), labels).select("doc_id", "quality", "kept")
