"""Model fitting with MLlib: k-means clusters and a multiclass logistic classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def kmeans_clusters(df: DataFrame, features: Sequence[str], k: int = 2, max_iter: int = 10, seed: int = 7,
                    model_path: str | None = None, name: str = "cluster", starts: int = 10) -> DataFrame:
    """A cluster id per row from k-means over ``features`` (unscaled); optionally saves the
    fitted model (centers and parameters). One random start can settle on a poor split, so the
    cheapest of ``starts`` runs is taken, seeded ``seed``, ``seed + 1`` and so on."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=list(features), outputCol="__features").transform(df)
    points = vec.select("__features").persist()
    runs = [KMeans(k=k, maxIter=max_iter, seed=seed + i, initMode="random", featuresCol="__features").fit(points)
            for i in range(starts)]
    model = min(runs, key=lambda m: m.summary.trainingCost)
    points.unpersist()
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(vec).withColumn(name, F.col("prediction").cast("int")).drop("__features", "prediction")


def hash_split(row_id: Column, train_share: int = 80) -> Column:
    """``train`` or ``test`` from a hash of the row id: the same id always lands on the
    same side, whatever the partitioning."""
    return F.when(F.pmod(F.xxhash64(row_id), F.lit(100)) < train_share, "train").otherwise("test")


def logistic_classify(df: DataFrame, features: Sequence[str], label: str, split: str = "split",
                      model_path: str | None = None, max_iter: int = 100) -> tuple[DataFrame, float]:
    """Fit a multinomial logistic regression on the ``train`` rows (labels indexed from
    the training rows) and predict every row; returns (rows with ``prediction`` as a label
    value, test accuracy). The accuracy is one aggregate over the test rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
    train = df.filter(F.col(split) == "train")
    indexer = StringIndexer(inputCol=label, outputCol="__label", handleInvalid="keep").fit(train)
    pipe = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=list(features), outputCol="__features"),
        LogisticRegression(family="multinomial", maxIter=max_iter, featuresCol="__features", labelCol="__label",
                           predictionCol="__pred", probabilityCol="__prob", rawPredictionCol="__raw"),
        IndexToString(inputCol="__pred", outputCol="prediction", labels=indexer.labels),
    ])
    model = pipe.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(df).drop("__label", "__features", "__pred", "__prob", "__raw")
    acc = scored.filter(F.col(split) == "test").agg(
        F.avg((F.col("prediction") == F.col(label)).cast("double"))).first()[0]
    return scored, acc
