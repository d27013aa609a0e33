"""Online-retail invoice lines: typed loading and exact money reports.

Money follows ``tidewater.functions.money``: each price is taken as its
nearest two-decimal value, products and sums are exact DECIMALs, and a
figure becomes a rounded DOUBLE only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_invoice_date
from tidewater.functions.money import cents, exact_mean, line_value, money
from tidewater.operators.dedupe import duplicates_with_copies
from tidewater.operators.itemsets import frequent_itemsets, frequent_pairs
from tidewater.operators.layout import cached
from tidewater.operators.learning import kmeans_segments
from tidewater.operators.ranking import top_k_per_group
from tidewater.operators.sketches import group_quantiles
from tidewater.session import fresh_folder, run_folder, table
from tidewater.sinks.catalog import create_database, replace_partitions
from tidewater.sinks.files import write_single_parquet
from tidewater.sources.files import INVOICE_RAW_SCHEMA, read_csv_typed

INVOICES = "invoices"


# --- loading -------------------------------------------------------------------------------

def type_invoices(raw: DataFrame) -> DataFrame:
    """Raw invoice lines with ``InvoiceDate`` parsed from dd-MM-yyyy H.mm to a DATE.

    Text that is not a real date and time in that form becomes NULL; no row
    is dropped and nothing fails.
    """
    return raw.withColumn("InvoiceDate", parse_invoice_date("InvoiceDate"))


def read_invoice_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Invoice CSV files with a header, typed; bad fields become NULL.

    Without line breaks in descriptions, ``multi_line=False`` lets several tasks share a file.
    """
    return type_invoices(read_csv_typed(spark, path, INVOICE_RAW_SCHEMA, mode="PERMISSIVE", multi_line=multi_line))


def invoice_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_invoices(table(spark, data_dir, INVOICES))


def load_months(raw: DataFrame, database: str = "sales_db", table_name: str = "invoices_by_month",
                location: str | None = None) -> DataFrame:
    """Load one delivery of raw invoice lines into a table partitioned by month; returns the table.

    A delivery holds whole months: it replaces the table's rows of the months it
    has lines of, lines without a date forming a month of their own.
    """
    spark = raw.sparkSession
    name = f"`{create_database(spark, database)}`.`{table_name}`"
    typed = type_invoices(raw).withColumn("month", F.trunc("InvoiceDate", "month"))
    replace_partitions(typed, name, "month", location=location or fresh_folder(spark, f"{database}.{table_name}"))
    return spark.table(name)


# --- totals --------------------------------------------------------------------------------

def totals(invoices: DataFrame) -> DataFrame:
    """Line count, total quantity, mean unit price and distinct invoice numbers."""
    return invoices.agg(
        F.count(F.lit(1)).alias("TotalRecords"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        exact_mean(cents("UnitPrice")).alias("AvgPrice"),
        F.count_distinct("InvoiceNo").alias("CountDistinct"))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals(table(spark, data_dir, INVOICES))


def count_checks_sql(spark: SparkSession, invoices: DataFrame) -> DataFrame:
    """All lines, lines with an invoice number, and total quantity, as SQL text."""
    return spark.sql(
        "SELECT count(*) AS TotalRecordsExpr, count(InvoiceNo) AS TotalStockCodeExpr, "
        "CAST(sum(Quantity) AS BIGINT) AS TotalQuantityExpr FROM {invoices}", invoices=invoices)


def invoice_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_checks_sql(spark, table(spark, data_dir, INVOICES))


def values_by_invoice(invoices: DataFrame) -> DataFrame:
    """Quantity and rounded value per country and invoice number (NULL number is a group)."""
    return (invoices.groupBy("Country", "InvoiceNo")
            .agg(F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
                 money(F.sum(line_value("UnitPrice", "Quantity"))).alias("InvoiceValue")))


def values_by_invoice_sql(spark: SparkSession, invoices: DataFrame) -> DataFrame:
    """The same per-invoice values written as SQL text over the invoices."""
    return spark.sql(
        "SELECT Country, InvoiceNo, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, "
        "CAST(round(sum(try_cast(UnitPrice AS DECIMAL(18,2)) * Quantity), 2) AS DOUBLE) AS InvoiceValue "
        "FROM {invoices} GROUP BY Country, InvoiceNo", invoices=invoices)


def invoice_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return values_by_invoice(table(spark, data_dir, INVOICES))


def invoice_stock_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per stock code, reduced key by key (combined map-side)."""
    inv = table(spark, data_dir, INVOICES)
    return inv.groupBy("StockCode").agg(F.sum("Quantity").cast("bigint").alias("total_quantity"))


# --- weekly and monthly --------------------------------------------------------------------

def _weekly_exact(typed: DataFrame, *week_keys: F.Column) -> DataFrame:
    return (typed.groupBy("Country", *week_keys)
            .agg(F.count("InvoiceNo").alias("NumInvoices"),
                 F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
                 F.round(F.sum(line_value("UnitPrice", "Quantity")), 2).alias("_value")))


def weekly_summary(typed: DataFrame) -> DataFrame:
    """Per country and ISO week number (years mixed): lines with a number, quantity, value."""
    w = _weekly_exact(typed, F.weekofyear("InvoiceDate").alias("WeekNumber"))
    return w.select("Country", "WeekNumber", "NumInvoices", "TotalQuantity",
                    F.col("_value").cast("double").alias("InvoiceValue"))


def weekly_summary_iso_year(typed: DataFrame) -> DataFrame:
    """Per country, ISO week-numbering year and ISO week."""
    w = _weekly_exact(typed, F.extract(F.lit("YEAROFWEEK"), F.col("InvoiceDate")).cast("int").alias("WeekYear"),
                      F.weekofyear("InvoiceDate").alias("WeekNumber"))
    return w.select("Country", "WeekYear", "WeekNumber", "NumInvoices", "TotalQuantity",
                    F.col("_value").cast("double").alias("InvoiceValue"))


def running_total(typed: DataFrame) -> DataFrame:
    """Weekly summary plus each country's running total of the rounded weekly values.

    The running sum is over exact DECIMALs in week-number order (the NULL
    week first), so it is free of floating-point drift.
    """
    w = _weekly_exact(typed, F.weekofyear("InvoiceDate").alias("WeekNumber"))
    frame = (Window.partitionBy("Country").orderBy(F.col("WeekNumber").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return w.select("Country", "WeekNumber", "NumInvoices", "TotalQuantity",
                    F.col("_value").cast("double").alias("InvoiceValue"),
                    money(F.sum("_value").over(frame)).alias("RunningTotal"))


def write_invoice_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> dict[str, str]:
    """Load and type the invoices once, cached, and write the four invoice reports from them.

    Writes ``totals``, ``values``, ``weekly`` (one Parquet data file) and
    ``running_total``, each into a new folder, under ``output/<report>`` if given,
    and returns the folder of each.  The cache is released when the reports are written.
    """
    typed = type_invoices(table(spark, data_dir, INVOICES)).select(
        "InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "Country")
    paths = {}
    with cached(typed):
        for name, report in invoice_reports(typed).items():
            paths[name] = run_folder(spark, f"invoice_{name}", output and f"{output}/{name}")
            if name == "weekly":
                write_single_parquet(report, paths[name])
            else:
                report.write.mode("errorifexists").parquet(paths[name])
    return paths


def invoice_weekly_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Weekly summary written as a single Parquet data file (with the other reports) and read back."""
    paths = write_invoice_reports(spark, data_dir, output)
    return spark.read.parquet(paths["weekly"])


def invoice_weekly_summary_iso_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_summary_iso_year(type_invoices(table(spark, data_dir, INVOICES)))


def invoice_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_total(type_invoices(table(spark, data_dir, INVOICES)))


def invoice_reports(typed: DataFrame) -> dict[str, DataFrame]:
    """The invoice reports that share one loaded input; cache ``typed`` around them."""
    return {"totals": totals(typed), "values": values_by_invoice(typed),
            "weekly": weekly_summary(typed), "running_total": running_total(typed)}


def monthly_value_change(typed: DataFrame) -> DataFrame:
    """Monthly value per country and the change from its previous month with sales."""
    monthly = (typed.where(F.col("InvoiceDate").isNotNull())
               .groupBy("Country", F.trunc("InvoiceDate", "month").alias("month"))
               .agg(F.round(F.sum(line_value("UnitPrice", "Quantity")), 2).alias("_v")))
    prev = F.lag("_v").over(Window.partitionBy("Country").orderBy("month"))
    return monthly.select("Country", "month", F.col("_v").cast("double").alias("value"),
                          prev.cast("double").alias("prev_value"),
                          money(F.col("_v") - prev).alias("change"))


def invoice_monthly_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_value_change(type_invoices(table(spark, data_dir, INVOICES)))


# --- customers, returns, products ----------------------------------------------------------

def customer_summary(typed: DataFrame) -> DataFrame:
    """Per known customer: invoices, lines, quantity, value, first and last date."""
    return (typed.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
            .agg(F.count_distinct("InvoiceNo").alias("invoices"), F.count(F.lit(1)).alias("lines"),
                 F.sum("Quantity").cast("bigint").alias("total_quantity"),
                 money(F.sum(line_value("UnitPrice", "Quantity"))).alias("total_value"),
                 F.min("InvoiceDate").alias("first_date"), F.max("InvoiceDate").alias("last_date")))


def invoice_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_summary(type_invoices(table(spark, data_dir, INVOICES)))


def returns_by_country(invoices: DataFrame) -> DataFrame:
    """Return lines (negative quantity), their quantity and value, and cancellation invoices."""
    q = F.col("Quantity").cast("bigint")
    is_return = q < 0
    return (invoices.groupBy("Country")
            .agg(F.count_if(is_return).alias("return_lines"),
                 F.sum(F.when(is_return, -q)).alias("returned_quantity"),
                 money(F.sum(F.when(is_return, cents("UnitPrice") * -q))).alias("returned_value"),
                 F.count_distinct(F.when(F.col("InvoiceNo").startswith("C"), F.col("InvoiceNo")))
                 .alias("cancelled_invoices"))
            .where(F.col("return_lines") > 0))


def invoice_returns_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_by_country(table(spark, data_dir, INVOICES))


def invoice_top_products_per_country(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k stock codes with the largest total quantity per country."""
    per_code = (table(spark, data_dir, INVOICES).groupBy("Country", "StockCode")
                .agg(F.sum("Quantity").cast("bigint").alias("total_quantity")))
    top = top_k_per_group(per_code, ["Country"], [F.col("total_quantity").desc(), F.col("StockCode").asc()], k)
    return top.select("Country", "rank", "StockCode", "total_quantity")


def invoice_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines occurring more than once (all 8 columns equal), with copies."""
    return duplicates_with_copies(table(spark, data_dir, INVOICES))


def invoice_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of unit price (in cents) per country."""
    inv = table(spark, data_dir, INVOICES).withColumn("_price", cents("UnitPrice"))
    q = group_quantiles(inv, ["Country"], "_price", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("Country", *[F.col(c).cast("double").alias(c) for c in ("p50", "p90", "p99")])


def basket_lines(invoices: DataFrame) -> DataFrame:
    """(InvoiceNo, StockCode) of purchased lines: a number present and quantity above 0."""
    return (invoices.where(F.col("InvoiceNo").isNotNull() & (F.col("Quantity") > 0))
            .select("InvoiceNo", "StockCode"))


def invoice_frequent_itemsets(spark: SparkSession, data_dir: str, support: float = 0.02) -> DataFrame:
    """Every stock-code set found together in at least ``support`` of invoices."""
    return frequent_itemsets(basket_lines(table(spark, data_dir, INVOICES)), "InvoiceNo", "StockCode", support)


def invoice_product_pairs(spark: SparkSession, data_dir: str, min_invoices: int = 5) -> DataFrame:
    """Pairs of stock codes bought together on at least ``min_invoices`` invoices."""
    return frequent_pairs(basket_lines(table(spark, data_dir, INVOICES)), "InvoiceNo", "StockCode",
                          min_invoices, left="code_a", right="code_b", count="invoices")


def customer_segments(typed: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means spending segments from recency, frequency and monetary value per customer."""
    summary = customer_summary(typed)
    last_day = typed.agg(F.max("InvoiceDate")).scalar()
    features = (summary
                .withColumn("recency_days", F.date_diff(F.lit(last_day), F.col("last_date")))
                .withColumn("_f_invoices", F.log1p("invoices"))
                .withColumn("_f_lines", F.log1p("lines"))
                .withColumn("_f_value", F.signum("total_value") * F.log1p(F.abs("total_value")))
                .withColumn("_f_recency", F.log1p(F.greatest(F.coalesce("recency_days", F.lit(0)), F.lit(0)))))
    seg = kmeans_segments(features, "CustomerID", ["_f_invoices", "_f_lines", "_f_value", "_f_recency"],
                          k=k, seed=seed)
    return seg.select("CustomerID", "segment", "invoices", "lines", "total_quantity", "total_value",
                      "recency_days")


def invoice_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_segments(type_invoices(table(spark, data_dir, INVOICES)))


# --- the same results stated in SQL (DuckDB dialect) ----------------------------------

_DATE_RE2 = r"^(\d{2})-(\d{2})-(\d{4}) (\d{1,2})\.(\d{2})$"
TYPED_INVOICES_CTE = f"""
WITH typed AS (
  SELECT InvoiceNo, StockCode, Description, Quantity,
         CASE WHEN regexp_matches(InvoiceDate, '{_DATE_RE2}') THEN CAST(try(make_timestamp(
              TRY_CAST(regexp_extract(InvoiceDate, '{_DATE_RE2}', 3) AS BIGINT),
              TRY_CAST(regexp_extract(InvoiceDate, '{_DATE_RE2}', 2) AS BIGINT),
              TRY_CAST(regexp_extract(InvoiceDate, '{_DATE_RE2}', 1) AS BIGINT),
              TRY_CAST(regexp_extract(InvoiceDate, '{_DATE_RE2}', 4) AS BIGINT),
              TRY_CAST(regexp_extract(InvoiceDate, '{_DATE_RE2}', 5) AS BIGINT), 0.0)) AS DATE) END AS InvoiceDate,
         UnitPrice, CustomerID, Country
  FROM invoices),
money AS (SELECT *, TRY_CAST(UnitPrice AS DECIMAL(18,2)) AS cents FROM typed)
"""

INVOICE_CSV_LOAD_SQL = TYPED_INVOICES_CTE + "SELECT * FROM typed"
INVOICE_TOTALS_SQL = """
SELECT count(*) AS TotalRecords, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       CAST(sum(TRY_CAST(UnitPrice AS DECIMAL(18,2))) AS DOUBLE) / count(UnitPrice) AS AvgPrice,
       count(DISTINCT InvoiceNo) AS CountDistinct
FROM invoices
"""
INVOICE_COUNT_CHECKS_SQL = """
SELECT count(*) AS TotalRecordsExpr, count(InvoiceNo) AS TotalStockCodeExpr,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantityExpr
FROM invoices
"""
INVOICE_VALUES_SQL = """
SELECT Country, InvoiceNo, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       CAST(round(sum(TRY_CAST(UnitPrice AS DECIMAL(18,2)) * Quantity), 2) AS DOUBLE) AS InvoiceValue
FROM invoices GROUP BY Country, InvoiceNo
"""
INVOICE_STOCK_CODE_TOTALS_SQL = """
SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS total_quantity FROM invoices GROUP BY StockCode
"""
INVOICE_WEEKLY_SUMMARY_SQL = TYPED_INVOICES_CTE + """
SELECT Country, CAST(weekofyear(InvoiceDate) AS INTEGER) AS WeekNumber, count(InvoiceNo) AS NumInvoices,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, CAST(round(sum(cents * Quantity), 2) AS DOUBLE) AS InvoiceValue
FROM money GROUP BY 1, 2
"""
INVOICE_WEEKLY_SUMMARY_ISO_YEAR_SQL = TYPED_INVOICES_CTE + """
SELECT Country, CAST(isoyear(InvoiceDate) AS INTEGER) AS WeekYear, CAST(weekofyear(InvoiceDate) AS INTEGER) AS WeekNumber,
       count(InvoiceNo) AS NumInvoices, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       CAST(round(sum(cents * Quantity), 2) AS DOUBLE) AS InvoiceValue
FROM money GROUP BY 1, 2, 3
"""
INVOICE_RUNNING_TOTAL_SQL = TYPED_INVOICES_CTE + """,
w AS (SELECT Country, CAST(weekofyear(InvoiceDate) AS INTEGER) AS WeekNumber, count(InvoiceNo) AS NumInvoices,
             CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, round(sum(cents * Quantity), 2) AS v
      FROM money GROUP BY 1, 2)
SELECT Country, WeekNumber, NumInvoices, TotalQuantity, CAST(v AS DOUBLE) AS InvoiceValue,
       CAST(round(sum(v) OVER (PARTITION BY Country ORDER BY WeekNumber NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS RunningTotal
FROM w
"""
INVOICE_MONTHLY_VALUE_CHANGE_SQL = TYPED_INVOICES_CTE + """,
m AS (SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, round(sum(cents * Quantity), 2) AS v
      FROM money WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2)
SELECT Country, month, CAST(v AS DOUBLE) AS value,
       CAST(lag(v) OVER (PARTITION BY Country ORDER BY month) AS DOUBLE) AS prev_value,
       CAST(round(v - lag(v) OVER (PARTITION BY Country ORDER BY month), 2) AS DOUBLE) AS change
FROM m
"""
INVOICE_CUSTOMER_SUMMARY_SQL = TYPED_INVOICES_CTE + """
SELECT CustomerID, count(DISTINCT InvoiceNo) AS invoices, count(*) AS lines,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity, CAST(round(sum(cents * Quantity), 2) AS DOUBLE) AS total_value,
       min(InvoiceDate) AS first_date, max(InvoiceDate) AS last_date
FROM money WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""
INVOICE_RETURNS_BY_COUNTRY_SQL = """
SELECT Country, count(*) FILTER (WHERE Quantity < 0) AS return_lines,
       CAST(sum(-CAST(Quantity AS BIGINT)) FILTER (WHERE Quantity < 0) AS BIGINT) AS returned_quantity,
       CAST(round(sum(TRY_CAST(UnitPrice AS DECIMAL(18,2)) * -CAST(Quantity AS BIGINT)) FILTER (WHERE Quantity < 0), 2)
            AS DOUBLE) AS returned_value,
       count(DISTINCT InvoiceNo) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancelled_invoices
FROM invoices GROUP BY Country HAVING count(*) FILTER (WHERE Quantity < 0) > 0
"""
INVOICE_TOP_PRODUCTS_PER_COUNTRY_SQL = """
SELECT Country, CAST(rank AS INTEGER) AS rank, StockCode, total_quantity FROM (
  SELECT Country, StockCode, total_quantity,
         row_number() OVER (PARTITION BY Country ORDER BY total_quantity DESC, StockCode) AS rank
  FROM (SELECT Country, StockCode, CAST(sum(Quantity) AS BIGINT) AS total_quantity FROM invoices GROUP BY 1, 2))
WHERE rank <= 5
"""
INVOICE_DUPLICATE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, count(*) AS copies
FROM invoices GROUP BY ALL HAVING count(*) >= 2
"""
INVOICE_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoices WHERE InvoiceNo IS NOT NULL AND Quantity > 0)
SELECT x.StockCode AS code_a, y.StockCode AS code_b, count(*) AS invoices
FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def new_customers_by_month(typed: DataFrame) -> DataFrame:
    """Customers per month of their first dated invoice line, with that month's value from them."""
    dated = typed.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())
    monthly = (dated.groupBy("CustomerID", F.trunc("InvoiceDate", "month").alias("month"))
               .agg(F.sum(line_value("UnitPrice", "Quantity")).alias("_value")))
    first = monthly.groupBy("CustomerID").agg(F.min("month").alias("month"), F.min_by("_value", "month").alias("_value"))
    return first.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"), money(F.sum("_value")).alias("first_month_value"))


def invoice_new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_customers_by_month(type_invoices(table(spark, data_dir, INVOICES)))


INVOICE_NEW_CUSTOMERS_BY_MONTH_SQL = TYPED_INVOICES_CTE + """,
d AS (SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, cents * Quantity AS v
      FROM money WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL),
f AS (SELECT CustomerID, min(month) AS month FROM d GROUP BY CustomerID)
SELECT f.month, count(DISTINCT f.CustomerID) AS new_customers, CAST(round(sum(d.v), 2) AS DOUBLE) AS first_month_value
FROM f JOIN d ON f.CustomerID = d.CustomerID AND f.month = d.month GROUP BY f.month
"""


def sales_subtotals(typed: DataFrame) -> DataFrame:
    """Invoices, quantity and value per country and month, per country, and in all, in reading order.

    Lines are first summed per invoice number, so the three levels and their distinct
    counts work on invoices instead of lines.
    """
    per_invoice = (typed.groupBy("Country", F.trunc("InvoiceDate", "month").alias("month"), "InvoiceNo")
                   .agg(F.sum("Quantity").cast("bigint").alias("quantity"), F.sum(line_value("UnitPrice", "Quantity")).alias("_value")))
    country, month = F.col("Country"), F.col("month")
    levels = per_invoice.groupingSets([[country, month], [country], []], country, month).agg(
        (2 - F.grouping("Country") - F.grouping("month")).cast("int").alias("level"), F.count_distinct("InvoiceNo").alias("invoices"),
        F.sum("quantity").alias("quantity"), money(F.sum("_value")).alias("value"))
    return (levels.select("level", "Country", "month", "invoices", "quantity", "value")
            .orderBy(F.asc_nulls_first("Country"), F.asc_nulls_first("month"), "level"))


def invoice_sales_subtotals(spark: SparkSession, path: str) -> DataFrame:
    """The sales report from invoice CSV files with a header."""
    return sales_subtotals(read_invoice_csv(spark, path))


INVOICE_SALES_SUBTOTALS_SQL = TYPED_INVOICES_CTE + """,
m AS (SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, InvoiceNo, Quantity, cents * Quantity AS v FROM money)
SELECT CAST(2 - grouping(Country) - grouping(month) AS INTEGER) AS level, Country, month, count(DISTINCT InvoiceNo) AS invoices,
       CAST(sum(Quantity) AS BIGINT) AS quantity, CAST(round(sum(v), 2) AS DOUBLE) AS value
FROM m GROUP BY GROUPING SETS ((Country, month), (Country), ())
HAVING count(*) > 0
ORDER BY Country NULLS FIRST, month NULLS FIRST, level
"""
