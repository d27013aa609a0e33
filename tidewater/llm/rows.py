"""Row identities, written intermediate tables and word counts shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_folder

FILE_ID, ROW_ID = "_corpus_file", "_corpus_row"
WHITE_SPACE = " \t\n\x0b\f\r"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    The result survives lost executors, has a flat plan, and Spark knows its
    real size when it picks a join strategy.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def identified(docs: DataFrame, name: str = "rows") -> DataFrame:
    """Add two columns that name each row for good: a hash of its file and its place in it.

    Unlike ``monotonically_increasing_id`` they do not depend on how a scan is
    split, so two passes over ``docs`` agree even when executors come and go.
    Tables that do not come straight from files are written first.  Rows that have
    the two columns keep them.
    """
    if {FILE_ID, ROW_ID} <= set(docs.columns):
        return docs
    ids = [F.xxhash64("_metadata.file_path").alias(FILE_ID),
           F.col("_metadata.row_index").alias(ROW_ID)]
    try:
        return docs.select("*", *ids)
    except AnalysisException:
        return saved(docs, name).select("*", *ids)


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; no words for NULL."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(inner != "", F.split(inner, "[ \\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """How many words the text has; 0 for NULL."""
    return F.size(words(text)).cast("bigint")
