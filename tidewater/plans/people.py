"""Birthdays typed as separate day, month and year text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import birthday
from tidewater.session import table

PEOPLE = "people"
SHORT_YEAR_PIVOT = 21


def with_birthday(people: DataFrame, pivot: int = SHORT_YEAR_PIVOT) -> DataFrame:
    return people.withColumn("birthday", birthday("day", "month", "year", pivot))


def birthdays(people: DataFrame, pivot: int = SHORT_YEAR_PIVOT) -> DataFrame:
    """One row per distinct (name, birthday) with a unique id, latest birthday first.

    The id is assigned after de-duplication, so it is unique across output
    rows; NULL birthdays sort last.  Name and id break ties, so the range
    partitioning of the sort can split a very common birthday (or the NULL
    group) over several tasks.
    """
    pairs = with_birthday(people, pivot).select("name", "birthday").distinct()
    return (pairs.select("name", F.monotonically_increasing_id().alias("id"), "birthday")
            .orderBy(F.col("birthday").desc_nulls_last(), F.col("name").asc(), F.col("id").asc()))


def people_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return birthdays(table(spark, data_dir, PEOPLE))


def people_invalid_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose parts name no real birthday, unchanged."""
    people = table(spark, data_dir, PEOPLE)
    return with_birthday(people).where(F.col("birthday").isNull()).select("name", "day", "month", "year")


def people_birth_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (name, birthday) pairs per calendar month of birth."""
    pairs = with_birthday(table(spark, data_dir, PEOPLE)).select("name", "birthday").distinct()
    return (pairs.where(F.col("birthday").isNotNull())
            .groupBy(F.month("birthday").alias("month")).agg(F.count(F.lit(1)).alias("people")))


def name_variants(people: DataFrame) -> DataFrame:
    """Pairs of cleaned names that one inserted, removed or replaced character turns into each other.

    Every name is cut once at each of its characters.  Names that agree but for the
    cut character, at the same place, differ by a replacement; a cut name that is
    itself a name, by an insertion.  So the joins yield pairs of the result alone,
    and no name meets all others.  The cuts of a name take the square of its length.
    """
    names = people.where("name is not null").groupBy(F.lower(F.trim("name")).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    place = F.explode(F.sequence(F.lit(1), F.length("name")))
    cuts = (names.where("name != ''").select("name", "rows", place.alias("place"))
            .withColumn("rest", F.concat(F.expr("left(name, place - 1)"), F.expr("substring(name, place + 1)"))))
    other = cuts.select("place", "rest", F.col("name").alias("other"), F.col("rows").alias("other_rows"))
    replaced = cuts.join(other, ["place", "rest"]).where("name < other").select("name", "rows", "other", "other_rows")
    shorter = names.select(F.col("name").alias("rest"), F.col("rows").alias("other_rows"))
    longer = cuts.select("name", "rows", "rest").distinct()
    inserted = longer.join(shorter, "rest").select("name", "rows", F.col("rest").alias("other"), "other_rows")
    first = F.col("name") < F.col("other")
    return replaced.unionByName(inserted).select(
        F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b"),
        F.when(first, F.col("rows")).otherwise(F.col("other_rows")).alias("rows_a"),
        F.when(first, F.col("other_rows")).otherwise(F.col("rows")).alias("rows_b"))


def people_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names so alike that one may be a misspelling of the other."""
    return name_variants(table(spark, data_dir, PEOPLE))


BIRTHDAY_CTE = r"""
WITH parts AS (
  SELECT name, day, month, year,
         CASE WHEN regexp_matches(trim(day), '^[0-9]+$') THEN TRY_CAST(trim(day) AS INTEGER) END AS d,
         CASE WHEN regexp_matches(trim(month), '^[0-9]+$') THEN TRY_CAST(trim(month) AS INTEGER) END AS m,
         CASE WHEN regexp_matches(trim(year), '^[0-9]+$') THEN TRY_CAST(trim(year) AS INTEGER) END AS y
  FROM people),
b AS (
  SELECT name, day, month, year,
         try(make_date(CASE WHEN y < 21 THEN y + 2000 WHEN y < 100 THEN y + 1900 ELSE y END, m, d)) AS birthday
  FROM parts)
"""
PEOPLE_BIRTHDAYS_WITHOUT_ID_SQL = BIRTHDAY_CTE + "SELECT DISTINCT name, birthday FROM b"
PEOPLE_INVALID_BIRTHDAYS_SQL = BIRTHDAY_CTE + "SELECT name, day, month, year FROM b WHERE birthday IS NULL"
PEOPLE_BIRTH_MONTH_COUNTS_SQL = BIRTHDAY_CTE + """
SELECT CAST(month(birthday) AS INTEGER) AS month, count(*) AS people
FROM (SELECT DISTINCT name, birthday FROM b WHERE birthday IS NOT NULL) GROUP BY 1
"""
