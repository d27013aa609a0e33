"""Running a caller's own Python code over a table.

Built-in expressions (everything else in this package) stay in the JVM and
in generated code; these helpers are for logic a caller supplies and Spark
cannot express.  Rows travel to Python in Arrow batches; a per-value function is
still called once per value, so prefer ``map_records`` for heavy work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def vectorized(fn: Callable, return_type: str) -> Callable:
    """Make a per-value Python function a UDF whose values travel in Arrow batches; NULL passes as None, integers stay integers."""
    return F.udf(fn, return_type, useArrow=True)


def apply_udf(df: DataFrame, column: str, fn: Callable, return_type: str = "string",
              output: str | None = None) -> DataFrame:
    """Replace (or add as ``output``) a column with ``fn`` applied to each value."""
    return df.withColumn(output or column, vectorized(fn, return_type)(F.col(column)))


def register_udf(spark: SparkSession, name: str, fn: Callable, return_type: str = "string") -> str:
    """Make ``fn`` callable from SQL text as ``name(value)``."""
    spark.udf.register(name, vectorized(fn, return_type))
    return name


def map_records(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | StructType) -> DataFrame:
    """Map each Arrow batch of rows (a pandas frame) to rows of a new schema."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def conform(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Bind columns by name to a record schema: reorder, drop extras, cast where safe."""
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return df.to(target)


def query_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run SQL text over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)
