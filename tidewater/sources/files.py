"""File readers with declared schemas.

Declared schemas avoid an inference pass over the data and make a bad record
either fail the read (``FAILFAST``) or become NULL (``PERMISSIVE``), by choice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The 15 declared columns of a flight-time file (no flight id)
FLIGHT_FILE_SCHEMA = (
    "FL_DATE DATE, OP_CARRIER STRING, OP_CARRIER_FL_NUM INT, ORIGIN STRING, "
    "ORIGIN_CITY_NAME STRING, DEST STRING, DEST_CITY_NAME STRING, CRS_DEP_TIME INT, "
    "DEP_TIME INT, WHEELS_ON INT, TAXI_IN INT, CRS_ARR_TIME INT, ARR_TIME INT, "
    "CANCELLED INT, DISTANCE INT"
)
# Dates in flight files are written month/day/year
FLIGHT_FILE_DATE_FORMAT = "M/d/yyyy"

# CSV options that keep text byte for byte: quotes doubled, no trimming.  Spark reads a field equal to nullValue
# as NULL, a quoted empty one included if that is "", so it is a control character here.
EXACT_TEXT = {"escape": '"', "nullValue": "\x00", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# The raw invoice columns, the date still as text
INVOICE_RAW_SCHEMA = (
    "InvoiceNo STRING, StockCode STRING, Description STRING, Quantity INT, "
    "InvoiceDate STRING, UnitPrice FLOAT, CustomerID INT, Country STRING"
)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV with a header row and inferred column types (one extra pass).

    Fields may hold line breaks, for which each file is read by one task.  Files without
    them are split over several tasks with ``multi_line=False``.
    """
    return spark.read.csv(path, header=True, inferSchema=True, multiLine=multi_line, **EXACT_TEXT)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV with a header row, every column as text (see ``read_csv_inferred``)."""
    return spark.read.csv(path, header=True, multiLine=multi_line, **EXACT_TEXT)


def _with_every_field(df: DataFrame) -> DataFrame:
    """Keep all columns in the scan, so a bad field fails the read whichever columns are used.

    The condition holds for every row, but cannot be decided without its fields.
    """
    return df.where(F.size(F.array(*[F.col(f"`{c}`").isNull() for c in df.columns])) == len(df.columns))


def read_csv_typed(spark: SparkSession, path: str, schema: str | StructType, *,
                   header: bool = True, date_format: str | None = None,
                   mode: str = "FAILFAST", multi_line: bool = False) -> DataFrame:
    """CSV under a declared schema.

    ``mode="FAILFAST"`` fails on a record with a field not of its type;
    ``"PERMISSIVE"`` turns such fields into NULL.  Text stays byte for byte: an empty
    field is NULL, a quoted empty one is empty text.  Fields with line breaks need
    ``multi_line``, and then each file is read by one task.
    """
    reader = (spark.read.schema(schema).option("header", header).option("mode", mode)
              .option("multiLine", multi_line).options(**EXACT_TEXT))
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return _with_every_field(reader.csv(path)) if mode == "FAILFAST" else reader.csv(path)


def read_json_typed(spark: SparkSession, path: str, schema: str | StructType, *,
                    date_format: str | None = None, mode: str = "FAILFAST") -> DataFrame:
    """JSON lines under a declared schema; missing fields read as NULL."""
    reader = spark.read.schema(schema).option("mode", mode)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return _with_every_field(reader.json(path)) if mode == "FAILFAST" else reader.json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Every JSON-lines file under ``path`` with an inferred schema."""
    return spark.read.json(path)


def read_glob(spark: SparkSession, fmt: str, glob: str, schema: str | StructType | None = None,
              **options) -> DataFrame:
    """All files matching ``glob`` in one format (csv, json, parquet, ...) as one table."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(glob)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` row per line."""
    return spark.read.text(path)


def read_headerless(spark: SparkSession, path: str, fields: Mapping[str, tuple[int, str]],
                    multi_line: bool = True) -> DataFrame:
    """Headerless delimited lines, fields picked by 1-based position and typed.

    ``fields`` maps an output name to (position, Spark type).  Quotes are
    honoured; a field that is not of its type becomes NULL.
    """
    raw = spark.read.option("header", False).option("multiLine", multi_line).options(**EXACT_TEXT).csv(path)
    cols = []
    for name, (pos, typ) in fields.items():
        c = F.col(f"_c{pos - 1}")
        cols.append((c if typ.lower() == "string" else c.try_cast(typ)).alias(name))
    return raw.select(*cols)


def lookup_table(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """A small table from literal rows under a DDL schema, for lookups and tests."""
    return spark.createDataFrame(list(rows), ddl)
