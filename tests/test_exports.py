import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewater.plans import exports as X
from tidewater.plans import flights as FL
from tidewater.session import latest_run, table
from tidewater.sinks.catalog import save_bucketed_table
from tidewater.sinks.files import read_avro


def _same_multiset(a, b):
    ra = sorted(map(tuple, a.collect()), key=repr)
    rb = sorted(map(tuple, b.collect()), key=repr)
    assert ra == rb


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_partitioned_json_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = os.path.join(tempfile.mkdtemp(prefix="json-export-"), "flights")
    back = X.flight_partitioned_json_export(spark, data_dir, output=out)
    assert back.columns == list(FL.FLIGHT_COLUMNS)
    assert_same_rows(back, data_dir, X.FLIGHT_TABLE_ROUND_TRIP_SQL)
    out = latest_run(spark, out).removeprefix("file:")
    carriers = os.listdir(out)
    assert all(c.startswith(("OP_CARRIER=", "_", ".")) for c in carriers)
    origin_dirs = glob.glob(os.path.join(out, "OP_CARRIER=*", "ORIGIN=*"))
    assert origin_dirs


def test_json_export_caps_records_and_reruns(spark, sf001):
    base = tempfile.mkdtemp(prefix="json-cap-")
    out = os.path.join(base, "flights")
    flights = table(spark, sf001, FL.FLIGHTS)
    X.export_partitioned_json(flights, out, max_records_per_file=500)
    with pytest.raises(Exception):
        X.export_partitioned_json(flights, out, max_records_per_file=500)
    rerun = os.path.join(base, "flights-rerun")
    X.export_partitioned_json(flights, rerun, max_records_per_file=500)
    assert X.read_partitioned_json(spark, rerun).count() == flights.count()
    counts = {r.OP_CARRIER + "/" + r.ORIGIN: r["count"]
              for r in flights.groupBy("OP_CARRIER", "ORIGIN").count().collect()}
    for folder in glob.glob(os.path.join(out, "OP_CARRIER=*", "ORIGIN=*")):
        files = glob.glob(os.path.join(folder, "*.json"))
        sizes = [sum(1 for _ in open(f, encoding="utf-8")) for f in files]
        assert max(sizes) <= 500
        key = folder.split("OP_CARRIER=")[1].split(os.sep)[0] + "/" + folder.split("ORIGIN=")[1]
        assert len(files) >= -(-counts[key] // 500)
    assert X.read_partitioned_json(spark, out).count() == flights.count()


def test_sorted_bucket_table(spark, odd_dir):
    back = X.flight_sorted_bucket_table(spark, odd_dir)
    assert back.columns == list(FL.FLIGHT_COLUMNS)
    assert_same_rows(back, odd_dir, X.FLIGHT_TABLE_ROUND_TRIP_SQL)
    meta = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED airline_db.flight_times_table")
            .collect()}
    assert meta.get("Num Buckets") == "5" and meta.get("Provider") == "csv"
    per_file = (back.select("ORIGIN", "OP_CARRIER", F.input_file_name().alias("f")).distinct()
                .groupBy("ORIGIN", "OP_CARRIER").agg(F.countDistinct(F.regexp_extract("f", r"_(\d{5})", 1)).alias("b")))
    assert per_file.where("b > 1").count() == 0
    again = X.flight_sorted_bucket_table(spark, odd_dir)
    assert again.count() == back.count()


def test_bucketed_merge_without_shuffle(spark, odd_dir):
    joined = X.flight_bucketed_merge(spark, odd_dir)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert_same_rows(joined, odd_dir, X.FLIGHT_BUCKETED_MERGE_SQL)


def test_bucketed_merge_of_large_tables_has_small_tasks(spark, odd_dir):
    rows = table(spark, odd_dir, X.FLIGHTS).count() + table(spark, odd_dir, X.ACTUALS).count()
    joined = X.flight_bucketed_merge(spark, odd_dir, database="sliced_db", rows_per_task=-(-rows // 6))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
    assert joined.rdd.getNumPartitions() == 6
    assert_same_rows(joined, odd_dir, X.FLIGHT_BUCKETED_MERGE_SQL)


def test_avro_round_trip(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="avro-"), "c")
    back = FL.flight_cancellations(spark, odd_dir, output=out)
    direct = FL.cancellations_by_city(table(spark, odd_dir, FL.FLIGHTS))
    _same_multiset(back, direct)
    assert glob.glob(os.path.join(out, "run-*", "*.avro"))


def test_rerun_replaces_named_output(spark, sf0001, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="avro-"), "c")
    FL.flight_cancellations(spark, sf0001, output=out)
    FL.flight_cancellations(spark, odd_dir, output=out)
    _same_multiset(read_avro(spark, latest_run(spark, out)), FL.cancellations_by_city(table(spark, odd_dir, FL.FLIGHTS)))


def test_csv_table_keeps_line_breaks_and_survives_a_failed_rerun(spark):
    base = tempfile.mkdtemp(prefix="csv-table-")
    rows = spark.createDataFrame([(i, f'a\nb "{i}" ,') for i in range(40)], "k int, v string").repartition(4)
    X.create_database(spark, "line_breaks")
    name = "`line_breaks`.`t`"
    save_bucketed_table(rows, name, 2, ["k"], location=f"{base}/1", fmt="csv", options=X.EXACT_CSV_OPTIONS)
    _same_multiset(spark.table(name), rows)
    assert len(spark.table(name).inputFiles()) > 2
    with pytest.raises(Exception):
        save_bucketed_table(rows.select(F.raise_error(F.lit("made up")).cast("int").alias("k"), "v"), name, 2, ["k"],
                            location=f"{base}/2")
    _same_multiset(spark.table(name), rows)
