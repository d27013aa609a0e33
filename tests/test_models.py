import os

import pytest

from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.operators.learning import area_under_roc, fold_of
from tidewater.plans import flights as FL
from tidewater.plans import survey as S
from tidewater.session import table


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_cancellation_model_quality_and_shape(spark, sf):
    data_dir = os.path.join(data_root(), sf)
    scores = FL.flight_cancellation_model(spark, data_dir)
    flights = table(spark, data_dir, FL.FLIGHTS)
    assert scores.count() == flights.select("id").distinct().count()
    assert scores.where("cancel_score < 0 OR cancel_score > 1 OR cancel_score IS NULL").count() == 0
    labelled = scores.join(flights.dropDuplicates(["id"]).select("id", "CANCELLED"), "id").where(
        "CANCELLED IS NOT NULL").withColumn("y", (F.col("CANCELLED") == 1).cast("int"))
    assert labelled.count() >= 5000
    assert area_under_roc(labelled, "cancel_score", "y") >= 0.65


def test_treatment_model_quality_and_shape(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    survey = table(spark, data_dir, S.SURVEY)
    scores = S.survey_treatment_model(spark, data_dir)
    assert scores.columns == ["Timestamp", "Country", "treatment", "treatment_score"]
    assert scores.count() == survey.count()
    assert scores.where("treatment_score < 0 OR treatment_score > 1 OR treatment_score IS NULL").count() == 0
    y = scores.withColumn("y", (F.col("treatment") == "Yes").cast("int"))
    assert area_under_roc(y, "treatment_score", "y") >= 0.68


def test_copies_share_a_fold(spark):
    rows = [("a", 1), ("a", 1), ("b", 2), ("b", 2), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v int").withColumn("fold", fold_of(["k", "v"], 5))
    per_row = df.groupBy("k", "v").agg(F.countDistinct("fold").alias("n")).collect()
    assert all(r.n == 1 for r in per_row)
