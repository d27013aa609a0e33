
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewater.plans import invoices as I
from tidewater.session import table

ORACLE = [
    (I.invoice_csv_load, I.INVOICE_CSV_LOAD_SQL),
    (I.invoice_totals, I.INVOICE_TOTALS_SQL),
    (I.invoice_count_checks, I.INVOICE_COUNT_CHECKS_SQL),
    (I.invoice_values, I.INVOICE_VALUES_SQL),
    (I.invoice_stock_code_totals, I.INVOICE_STOCK_CODE_TOTALS_SQL),
    (I.invoice_weekly_summary, I.INVOICE_WEEKLY_SUMMARY_SQL),
    (I.invoice_weekly_summary_iso_year, I.INVOICE_WEEKLY_SUMMARY_ISO_YEAR_SQL),
    (I.invoice_running_total, I.INVOICE_RUNNING_TOTAL_SQL),
    (I.invoice_monthly_value_change, I.INVOICE_MONTHLY_VALUE_CHANGE_SQL),
    (I.invoice_customer_summary, I.INVOICE_CUSTOMER_SUMMARY_SQL),
    (I.invoice_returns_by_country, I.INVOICE_RETURNS_BY_COUNTRY_SQL),
    (I.invoice_top_products_per_country, I.INVOICE_TOP_PRODUCTS_PER_COUNTRY_SQL),
    (I.invoice_duplicate_lines, I.INVOICE_DUPLICATE_LINES_SQL),
    (I.invoice_product_pairs, I.INVOICE_PRODUCT_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_date_parsing_rules(spark):
    rows = [("14-08-2023 9.57",), ("14-08-2023 19.05",), ("31-02-2023 9.00",), ("2023-08-14",),
            ("",), (None,), ("14-08-2023 24.00",), ("4-08-2023 9.57",), (" 14-08-2023 9.57",)]
    df = spark.createDataFrame([(r[0], "x") for r in rows], "InvoiceDate string, k string")
    got = [r.InvoiceDate for r in I.type_invoices(df).collect()]
    assert [str(d) if d else None for d in got] == ["2023-08-14", "2023-08-14"] + [None] * 7


def test_dataframe_and_sql_values_agree(spark, odd_dir):
    inv = table(spark, odd_dir, I.INVOICES)
    a = sorted(map(tuple, I.values_by_invoice(inv).collect()), key=repr)
    b = sorted(map(tuple, I.values_by_invoice_sql(spark, inv).collect()), key=repr)
    assert a == b


def test_running_total_ends_at_country_total(spark, odd_dir):
    typed = I.type_invoices(table(spark, odd_dir, I.INVOICES))
    rt = I.running_total(typed)
    last = rt.groupBy("Country").agg(F.max_by("RunningTotal", F.coalesce("WeekNumber", F.lit(-1))).alias("last"),
                                     F.round(F.sum(F.col("InvoiceValue").cast("decimal(20,2)")), 2)
                                     .cast("double").alias("total"))
    assert last.where("last != total").count() == 0


def test_iso_year_rows_sum_to_weekly(spark, odd_dir):
    typed = I.type_invoices(table(spark, odd_dir, I.INVOICES))
    iso = (I.weekly_summary_iso_year(typed).groupBy("Country", "WeekNumber")
           .agg(F.sum("NumInvoices").alias("n"), F.sum("TotalQuantity").alias("q")))
    weekly = I.weekly_summary(typed).select("Country", "WeekNumber", F.col("NumInvoices").alias("n"),
                                            F.col("TotalQuantity").alias("q"))
    assert iso.exceptAll(weekly).count() == 0 and weekly.exceptAll(iso).count() == 0


def _brute_itemsets(baskets, min_count):
    found = {}
    items = sorted({i for b in baskets for i in b})
    frequent = [frozenset([i]) for i in items if sum(i in b for b in baskets) >= min_count]
    level = frequent
    while level:
        for s in level:
            found[tuple(sorted(s))] = sum(s <= b for b in baskets)
        cands = {a | b for a in level for b in level if len(a | b) == len(a) + 1}
        level = [c for c in cands if sum(c <= b for b in baskets) >= min_count]
    return found


def test_frequent_itemsets_match_brute_force(spark, sf001):
    got = {tuple(r["items"]): r.freq for r in I.invoice_frequent_itemsets(spark, sf001).collect()}
    lines = I.basket_lines(table(spark, sf001, I.INVOICES)).toPandas()
    baskets = [frozenset(g.StockCode) for _, g in lines.groupby("InvoiceNo")]
    from math import ceil
    want = _brute_itemsets(baskets, ceil(0.02 * len(baskets) - 1e-9))
    assert got == want


def test_frequent_itemsets_small_made_up(spark):
    rows = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("2", "b"), ("2", "c"), ("3", "a"), ("3", "c"),
            ("4", "d")]
    df = spark.createDataFrame(rows, "InvoiceNo string, StockCode string")
    from tidewater.operators.itemsets import frequent_itemsets
    got = {tuple(r["items"]): r.freq for r in frequent_itemsets(df, "InvoiceNo", "StockCode", 0.5).collect()}
    assert got == {("a",): 3, ("b",): 2, ("c",): 2, ("a", "b"): 2, ("a", "c"): 2}


def test_price_quantiles_within_rank_error(spark, odd_dir):
    got = {r.Country: (r.p50, r.p90, r.p99) for r in I.invoice_price_quantiles_approx(spark, odd_dir).collect()}
    pdf = (table(spark, odd_dir, I.INVOICES).select("Country", F.col("UnitPrice").cast("decimal(18,2)")
                                                    .cast("double").alias("p")).toPandas().dropna())
    from math import ceil
    for country, grp in pdf.groupby("Country"):
        vals = sorted(grp.p)
        n = len(vals)
        for q, v in zip((0.5, 0.9, 0.99), got[country]):
            target = max(1, ceil(q * n))
            assert v in [x for i, x in enumerate(vals, 1) if abs(i - target) <= 0.01 * n]


def test_customer_segments_cover_customers(spark, sf001):
    seg = I.invoice_customer_segments(spark, sf001)
    customers = table(spark, sf001, I.INVOICES).where("CustomerID IS NOT NULL").select("CustomerID").distinct()
    assert seg.count() == customers.count()
    assert seg.select("segment").distinct().count() >= 2


def test_reports_written_from_one_load(spark, odd_dir, tmp_path):
    import os
    paths = I.write_invoice_reports(spark, odd_dir, str(tmp_path / "reports"))
    assert set(paths) == {"totals", "values", "weekly", "running_total"}
    weekly_files = [f for f in os.listdir(paths["weekly"]) if f.endswith(".parquet")]
    assert len(weekly_files) == 1
    typed = I.type_invoices(table(spark, odd_dir, I.INVOICES))
    for name, want in I.invoice_reports(typed).items():
        got = spark.read.parquet(paths[name])
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_a_delivery_replaces_its_months_alone(spark):
    schema = "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, UnitPrice float, CustomerID int, Country string"

    def delivery(*lines):
        return spark.createDataFrame([(no, "s", text, 1, day, 1.0, None, "X") for no, text, day in lines], schema)

    I.load_months(delivery(("1", "", "01-03-2024 9.00"), ("1", "", "01-03-2024 9.00"), ("2", None, "31-03-2024 9.00"),
                                  ("3", "a\nb", "01-04-2024 9.00"), ("4", "x", None)), "delivery_test")
    untouched = {r.f for r in spark.table("delivery_test.invoices_by_month").where("InvoiceNo = '1'").selectExpr("_metadata.file_path f").collect()}
    for _ in range(2):
        loaded = I.load_months(delivery(("5", "y", "02-04-2024 9.00"), ("6", "z", "no date")), "delivery_test")
        got = [(r.InvoiceNo, r.Description, r.month and str(r.month)) for r in loaded.collect()]
        assert sorted(got, key=str) == [("1", "", "2024-03-01"), ("1", "", "2024-03-01"), ("2", None, "2024-03-01"),
                                        ("5", "y", "2024-04-01"), ("6", "z", None)]
    assert {r.f for r in loaded.where("InvoiceNo = '1'").selectExpr("_metadata.file_path f").collect()} == untouched
