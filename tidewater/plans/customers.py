"""What customers do over time: returns traced to purchases, and cohorts that come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.intervals import latest_match
from tidewater.plans.invoices import INVOICES, TYPED_INVOICES_CTE, type_invoices
from tidewater.session import table


def return_purchases(typed: DataFrame) -> DataFrame:
    """Each returned line of a known customer with their latest earlier purchase of the product.

    A purchase on the day of the return counts.  Without one, ``purchase_date`` and
    ``days_between`` are NULL.
    """
    lines = typed.where("CustomerID is not null and InvoiceDate is not null").withColumnRenamed("InvoiceDate", "return_date")
    returns = lines.where("Quantity < 0").select("InvoiceNo", "StockCode", "CustomerID", "Quantity", "return_date")
    traced = latest_match(returns, lines.where("Quantity > 0"), ["CustomerID", "StockCode"], "return_date", "purchase_date")
    return traced.select(*returns.columns, "purchase_date", F.date_diff("return_date", "purchase_date").alias("days_between"))


def invoice_return_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_purchases(type_invoices(table(spark, data_dir, INVOICES)))


INVOICE_RETURN_PURCHASES_SQL = TYPED_INVOICES_CTE + """,
known AS (SELECT * FROM typed WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL),
r AS (SELECT *, (SELECT max(p.InvoiceDate) FROM known p WHERE p.Quantity > 0 AND p.CustomerID = k.CustomerID
                 AND p.StockCode = k.StockCode AND p.InvoiceDate <= k.InvoiceDate) AS purchase_date
      FROM known k WHERE Quantity < 0)
SELECT InvoiceNo, StockCode, CustomerID, Quantity, InvoiceDate AS return_date, purchase_date,
       CAST(InvoiceDate - purchase_date AS INTEGER) AS days_between
FROM r
"""


def cohort_retention(typed: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later one.

    Each customer is reduced to the set of months in which they bought, so repeated
    lines and busy customers add nothing.
    """
    bought = typed.where("CustomerID is not null and InvoiceDate is not null and Quantity > 0")
    months = bought.groupBy("CustomerID").agg(F.collect_set(F.trunc("InvoiceDate", "month")).alias("_months"))
    since = (months.select(F.array_min("_months").alias("cohort"), F.explode("_months").alias("_month"))
             .groupBy("cohort", F.months_between("_month", "cohort").cast("int").alias("months_since"))
             .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return since.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def invoice_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(type_invoices(table(spark, data_dir, INVOICES)))


INVOICE_COHORT_RETENTION_SQL = TYPED_INVOICES_CTE + """,
m AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month FROM typed
      WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL AND Quantity > 0),
f AS (SELECT CustomerID, min(month) AS cohort FROM m GROUP BY CustomerID),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS customers, cohort_size,
       count(*)::DOUBLE / cohort_size AS retention
FROM m JOIN f USING (CustomerID) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""
