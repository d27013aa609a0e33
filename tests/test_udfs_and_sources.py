import os
import re
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tidewater.functions.text import GENDER_RULES
from tidewater.functions.udfs import apply_udf, conform, map_records, query_view, register_udf
from tidewater.operators.layout import cached, partition_count, partition_profile, spread_round_robin
from tidewater.plans import survey as S
from tidewater.session import table
from tidewater.sinks.files import read_avro, write_avro, write_csv, write_single_parquet
from tidewater.sources.files import lookup_table, read_csv_inferred, read_csv_text, read_glob, read_json_inferred


def recode_in_python(text):
    """The gender recoding written as plain Python, as a caller might supply it."""
    if text is None:
        return "Unknown"
    low = text.lower()
    for label, pattern in GENDER_RULES:
        if re.search(pattern, low):
            return label
    return "Unknown"


def test_udf_gets_integers_beside_nulls(spark):
    rows = spark.createDataFrame([(5,), (None,)], "n int")
    assert [r.n for r in apply_udf(rows, "n", repr).collect()] == ["5", "None"]


def test_udf_agrees_with_builtin(spark, odd_dir):
    survey = table(spark, odd_dir, S.SURVEY)
    builtin = S.recode_gender(survey).select("Gender").collect()
    via_udf = apply_udf(survey, "Gender", recode_in_python).select("Gender").collect()
    assert [r.Gender for r in builtin] == [r.Gender for r in via_udf]
    register_udf(spark, "recode_py", recode_in_python)
    via_sql = survey.select(F.expr("recode_py(Gender)").alias("Gender")).collect()
    assert [r.Gender for r in via_sql] == [r.Gender for r in builtin]


def test_map_records_and_conform(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    out = map_records(df, lambda pdf: pd.DataFrame({"v": pdf.v.str.upper(), "k2": pdf.k * 2}), "v string, k2 int")
    assert sorted(map(tuple, out.collect())) == [("A", 2), ("B", 4)]
    assert conform(df, "v string, k bigint").columns == ["v", "k"]
    assert query_view(spark, df, "tiny", "SELECT sum(k) AS s FROM tiny").first().s == 3


def test_csv_and_json_readers_and_writers(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="io-")
    survey = table(spark, odd_dir, S.SURVEY)
    write_csv(survey, os.path.join(base, "csv"), header=True)
    back = read_csv_inferred(spark, os.path.join(base, "csv"))
    assert back.count() == survey.count() and back.columns == survey.columns
    survey.limit(50).write.json(os.path.join(base, "json"))
    assert read_json_inferred(spark, os.path.join(base, "json")).count() == 50
    assert read_glob(spark, "json", os.path.join(base, "json", "*.json")).count() == 50


def test_avro_and_single_parquet(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="io2-")
    counts = S.country_counts(table(spark, odd_dir, S.SURVEY))
    write_avro(counts, os.path.join(base, "a"))
    assert sorted(map(tuple, read_avro(spark, os.path.join(base, "a")).collect())) == sorted(map(tuple, counts.collect()))
    write_single_parquet(counts, os.path.join(base, "p"))
    assert len([f for f in os.listdir(os.path.join(base, "p")) if f.endswith(".parquet")]) == 1


def test_layout_helpers(spark, odd_dir):
    df = table(spark, odd_dir, S.SURVEY)
    spread = spread_round_robin(df, 3)
    assert partition_count(spread) == 3
    assert sum(r.rows for r in partition_profile(spread).collect()) == df.count()
    with cached(df) as c:
        assert c.count() == df.count() and c.is_cached
    assert not df.is_cached
    lookup = lookup_table(spark, [("01", "x")], "prod_id string, prod_name string")
    assert lookup.first().prod_name == "x"


def test_csv_text_survives_byte_for_byte(spark, tmp_path):
    texts = ["", None, "a\nb", "a\r\nb", "a\rb", "\n", ' "quoted", ', "NULL", "back\\slash\\", "\\", " "]
    rows = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "k int, v string, w string")
    write_csv(rows, str(tmp_path / "t"))
    for back in (read_csv_text(spark, str(tmp_path / "t")), read_csv_inferred(spark, str(tmp_path / "t"))):
        assert {int(r.k): (r.v, r.w) for r in back.collect()} == {i: (t, t) for i, t in enumerate(texts)}


def test_plain_csv_files_are_split(spark, tmp_path):
    write_csv(spark.range(200_000).repartition(1), str(tmp_path / "t"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert partition_count(read_csv_inferred(spark, str(tmp_path / "t"), multi_line=False)) > 2
        assert partition_count(read_csv_inferred(spark, str(tmp_path / "t"))) == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
