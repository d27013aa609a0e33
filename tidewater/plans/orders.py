"""Order lines and the product catalog: lookups, anti-joins and product revenue.

The catalog is joined with Spark choosing the strategy: it is broadcast only
while its measured size is under ``spark.sql.autoBroadcastJoinThreshold``,
otherwise both sides are shuffled on ``prod_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedupe import one_row_per_key
from tidewater.operators.running import running_sum
from tidewater.session import run_folder, table
from tidewater.sinks.files import write_json

ORDER_LINES = "order_lines"
PRODUCTS = "products"


def product_lookup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line named by a left lookup into the catalog; unknown products keep NULL.

    The price is the line's own charged price; a product listed twice gives two rows.
    """
    orders = lines.withColumnsRenamed({"qty": "order_qty"})
    catalog = products.select("prod_id", "prod_name")
    return orders.join(catalog, "prod_id", "left").select("order_id", "prod_name", "unit_price", "order_qty")


def order_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_lookup(table(spark, data_dir, ORDER_LINES), table(spark, data_dir, PRODUCTS))


def order_lines_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose product id is NULL or missing from the catalog."""
    lines = table(spark, data_dir, ORDER_LINES)
    return lines.join(table(spark, data_dir, PRODUCTS).select("prod_id"), "prod_id", "left_anti").select(
        "order_id", "prod_id", "unit_price", "qty")


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows that no order line refers to."""
    ordered = table(spark, data_dir, ORDER_LINES).where(F.col("prod_id").isNotNull()).select("prod_id").distinct()
    return table(spark, data_dir, PRODUCTS).join(ordered, "prod_id", "left_anti")


def discount_hundredths(list_price: F.Column, price: F.Column) -> F.Column:
    """100 * (list - price) / list in hundredths, rounded half away from zero, exactly.

    Integer arithmetic: round(n / d) = sign * floor((2|n| + |d|) / (2|d|)).
    """
    n = (list_price.cast("bigint") - price.cast("bigint")) * 10000
    d = list_price.cast("bigint")
    num = F.abs(n) * 2 + F.abs(d)
    den = F.abs(d) * 2
    magnitude = ((num - F.pmod(num, den)) / den).cast("bigint")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, sign * magnitude)


def price_vs_list(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Charged against list price as a discount percentage (NULL when the list price is 0)."""
    joined = lines.join(products.select("prod_id", "list_price"), "prod_id")
    pct = (discount_hundredths(F.col("list_price"), F.col("unit_price")) / 100).cast("double")
    return joined.select("order_id", "prod_id", "unit_price", "list_price", pct.alias("discount_pct"))


def order_price_vs_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_vs_list(table(spark, data_dir, ORDER_LINES), table(spark, data_dir, PRODUCTS))


def order_value_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, revenue and distinct orders per ordered product id."""
    lines = table(spark, data_dir, ORDER_LINES).where(F.col("prod_id").isNotNull())
    return lines.groupBy("prod_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("bigint").alias("units"),
        F.sum(F.col("unit_price").cast("bigint") * F.col("qty")).alias("revenue"),
        F.count_distinct("order_id").alias("orders"))


ORDER_PRODUCT_LOOKUP_SQL = """
SELECT o.order_id, p.prod_name, o.unit_price, o.qty AS order_qty
FROM order_lines o LEFT JOIN products p ON o.prod_id = p.prod_id
"""
ORDER_LINES_UNKNOWN_PRODUCTS_SQL = """
SELECT order_id, prod_id, unit_price, qty FROM order_lines o
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.prod_id = o.prod_id)
"""
PRODUCTS_NEVER_ORDERED_SQL = """
SELECT * FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.prod_id = p.prod_id)
"""
ORDER_PRICE_VS_LIST_SQL = """
SELECT o.order_id, o.prod_id, o.unit_price, p.list_price,
       CASE WHEN p.list_price <> 0 THEN
         (CASE WHEN ((p.list_price::BIGINT - o.unit_price) < 0) <> (p.list_price < 0) THEN -1 ELSE 1 END)
         * ((2 * abs((p.list_price::BIGINT - o.unit_price) * 10000) + abs(p.list_price::BIGINT))
            // (2 * abs(p.list_price::BIGINT))) / 100.0 END AS discount_pct
FROM order_lines o JOIN products p ON o.prod_id = p.prod_id
"""
ORDER_VALUE_BY_PRODUCT_SQL = """
SELECT prod_id, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(unit_price::BIGINT * qty) AS BIGINT) AS revenue, count(DISTINCT order_id) AS orders
FROM order_lines WHERE prod_id IS NOT NULL GROUP BY prod_id
"""


def stock_allocation(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's stock given to orders in the order of their ids, as far as it lasts.

    ``backordered`` is what an order must wait for.  Earlier orders count through a running
    total that covers a popular product by several tasks.
    """
    stock = products.where("prod_id is not null").groupBy("prod_id").agg(F.greatest(F.sum("qty"), F.lit(0)).alias("_stock"))
    ordered = (lines.where("prod_id is not null").join(stock.select("prod_id"), "prod_id", "left_semi")
               .groupBy("order_id", "prod_id").agg(F.greatest(F.sum("qty"), F.lit(0)).cast("bigint").alias("ordered")))
    so_far = running_sum(ordered, ["prod_id"], ["order_id"], F.col("ordered"), "_taken").join(stock, "prod_id")
    left = F.greatest(F.col("_stock") - (F.col("_taken") - F.col("ordered")), F.lit(0))
    return (so_far.withColumn("allocated", F.least("ordered", left).cast("bigint"))
            .select("order_id", "prod_id", "ordered", "allocated", (F.col("ordered") - F.col("allocated")).alias("backordered")))


def order_stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_allocation(table(spark, data_dir, ORDER_LINES), table(spark, data_dir, PRODUCTS))


ORDER_STOCK_ALLOCATION_SQL = """
WITH s AS (SELECT prod_id, greatest(sum(qty), 0) AS stock FROM products GROUP BY prod_id),
o AS (SELECT order_id, prod_id, greatest(sum(qty), 0) AS ordered, any_value(stock) AS stock
      FROM order_lines JOIN s USING (prod_id) GROUP BY order_id, prod_id),
a AS (SELECT *, coalesce(sum(ordered) OVER (PARTITION BY prod_id ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM o)
SELECT order_id, prod_id, CAST(ordered AS BIGINT) AS ordered, CAST(least(ordered, greatest(stock - before, 0)) AS BIGINT) AS allocated,
       CAST(ordered - least(ordered, greatest(stock - before, 0)) AS BIGINT) AS backordered
FROM a
"""


def product_catalog_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with one row per product id, for lookups that must not double an order line."""
    return one_row_per_key(table(spark, data_dir, PRODUCTS), ["prod_id"])


ORDER_DOCUMENT_SCHEMA = ("order_id STRING, lines ARRAY<STRUCT<prod_id: STRING, prod_name: STRING, list_price: INT, unit_price: INT, "
                         "qty: INT>>, total BIGINT")


def order_documents_of(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One nested document per order, its lines named and priced from the catalog.

    Of products listed twice, the highest list price counts, then the first name.
    """
    dearest = products.groupBy("prod_id").agg(F.max("list_price").alias("list_price"))
    catalog = products.join(dearest, ["prod_id", "list_price"]).groupBy("prod_id", "list_price").agg(F.min("prod_name").alias("prod_name"))
    line = F.struct("prod_id", "prod_name", "list_price", "unit_price", "qty")
    return (lines.select("order_id", "prod_id", "unit_price", "qty").join(catalog, "prod_id", "left").groupBy("order_id")
            .agg(F.sort_array(F.collect_list(line)).alias("lines"), F.sum(F.col("unit_price").cast("bigint") * F.col("qty")).alias("total")))


def order_documents(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The documents written as JSON lines, one per order, and read back.

    Each run writes a new folder, in ``output`` if given; ``session.latest_run`` names the newest.
    """
    path = run_folder(spark, "order_documents", output)
    write_json(order_documents_of(table(spark, data_dir, ORDER_LINES), table(spark, data_dir, PRODUCTS)), path)
    return spark.read.schema(ORDER_DOCUMENT_SCHEMA).json(path)
