"""Learned scores with out-of-sample guarantees, and customer segmentation.

``cross_fitted_scores`` splits rows into folds by a hash of caller-chosen key
columns, so copies of a row always share a fold.  The model that scores a
fold is trained only on the other folds, so no score comes from a model that
saw the row (or a copy of it).  Categorical inputs are one-hot encoded, and
the encoders are fitted on feature values only, never on labels.  All fitting
is Spark ML, distributed over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir


def fold_of(columns: Sequence[str], folds: int):
    """Fold number 0..folds-1 from a hash of ``columns``; equal rows share a fold."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(folds)).cast("int")


def _feature_pipeline(categorical: Sequence[str], numeric: Sequence[str]) -> Pipeline:
    idx = [f"_{c}_idx" for c in categorical]
    hot = [f"_{c}_hot" for c in categorical]
    stages = []
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=hot, handleInvalid="keep", dropLast=False))
    stages.append(VectorAssembler(inputCols=hot + [f"_{c}_num" for c in numeric],
                                  outputCol="_features", handleInvalid="keep"))
    return Pipeline(stages=stages)


def cross_fitted_scores(df: DataFrame, label: str, categorical: Sequence[str], numeric: Sequence[str],
                        fold_keys: Sequence[str], score: str, folds: int = 5,
                        reg: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Add ``score`` = P(label = 1) from a model that never saw the row's fold.

    ``label`` is 0/1 or NULL; NULL-label rows are scored but not trained on.
    Categorical columns are cast to text (NULL becomes its own category);
    numeric columns are cast to DOUBLE with NULL replaced by 0 plus a NULL
    indicator.
    """
    ensure_checkpoint_dir(df.sparkSession)
    prepared = df.withColumn("_fold", fold_of(fold_keys, folds))
    num_cols = []
    for c in numeric:
        prepared = prepared.withColumn(f"_{c}_num", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        prepared = prepared.withColumn(f"_{c}_isnull_num", F.col(c).isNull().cast("double"))
        num_cols += [c, f"{c}_isnull"]
    for c in categorical:
        prepared = prepared.withColumn(f"_{c}_text", F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")))
    features = _feature_pipeline([f"_{c}_text" for c in categorical], num_cols).fit(prepared).transform(prepared)
    features = features.withColumn("_label", F.col(label).cast("double")).cache()
    scored = None
    try:
        for k in range(folds):
            train = features.where((F.col("_fold") != k) & F.col("_label").isNotNull())
            model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg,
                                       elasticNetParam=0.0, maxIter=max_iter).fit(train)
            part = (model.transform(features.where(F.col("_fold") == k))
                    .withColumn(score, vector_to_array("probability")[1]))
            part = part.select(*df.columns, score)
            scored = part if scored is None else scored.unionByName(part)
        return scored.checkpoint(eager=True)
    finally:
        features.unpersist()


def area_under_roc(df: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label`` (NULL labels skipped)."""
    data = df.where(F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_l"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_l", metricName="areaUnderROC")
    return ev.evaluate(data)


def kmeans_segments(df: DataFrame, key: str, features: Sequence[str], k: int = 4,
                    seed: int = 7, segment: str = "segment") -> DataFrame:
    """Cluster rows on standardized ``features`` with k-means; adds ``segment``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    km = KMeans(featuresCol="_features", predictionCol=segment, k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, km]).fit(df)
    return model.transform(df).select(*df.columns, F.col(segment).cast("int").alias(segment))
