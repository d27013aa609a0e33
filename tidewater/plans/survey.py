"""Workplace mental-health survey: counts, recoding, profiles and a treatment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import GENDER_DEFAULT, GENDER_RULES, recode, register_recoder
from tidewater.operators.dedupe import duplicates_with_copies
from tidewater.operators.learning import cross_fitted_scores
from tidewater.operators.sketches import group_quantiles
from tidewater.session import table
from tidewater.sources.files import read_csv_inferred, read_csv_text, read_headerless

SURVEY = "survey_responses"
AGE_LIMIT = 40
# the survey answers a model may learn from: every column but the label, the time stamp and free text
ANSWER_COLUMNS = (
    "Gender", "Country", "state", "self_employed", "family_history", "work_interfere",
    "no_employees", "remote_work", "tech_company", "benefits", "care_options",
    "wellness_program", "seek_help", "anonymity", "leave", "mental_health_consequence",
    "phys_health_consequence", "coworkers", "supervisor", "mental_health_interview",
    "phys_health_interview", "mental_vs_physical", "obs_consequence",
)


# --- respondents under an age limit per country -------------------------------------------

def country_counts(survey: DataFrame, age_limit: int = AGE_LIMIT) -> DataFrame:
    """Rows with ``Age < age_limit`` per exact ``Country`` text (NULL ages never qualify)."""
    return survey.where(F.col("Age") < age_limit).groupBy("Country").count()


def country_counts_sql(spark: SparkSession, survey: DataFrame, age_limit: int = AGE_LIMIT) -> DataFrame:
    """The same count written as SQL text over the survey."""
    return spark.sql(
        "SELECT Country, count(*) AS count FROM {survey} WHERE Age < :limit GROUP BY Country",
        args={"limit": age_limit}, survey=survey)


def country_counts_from_csv(spark: SparkSession, path: str, age_limit: int = AGE_LIMIT, multi_line: bool = True) -> DataFrame:
    """Under-limit respondents per country from survey CSV files with a header row.

    Without line breaks in comments, ``multi_line=False`` lets several tasks share a file.
    """
    return country_counts(read_csv_inferred(spark, path, multi_line), age_limit)


def survey_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents younger than 40 per country."""
    return country_counts(table(spark, data_dir, SURVEY))


SURVEY_COUNTRY_COUNTS_SQL = """
SELECT Country, count(*) AS count FROM survey_responses WHERE Age < 40 GROUP BY Country
"""


# headerless survey lines: position 2 is the age, position 4 the country
HEADERLESS_FIELDS = {"Age": (2, "int"), "Country": (4, "string")}


def country_counts_from_lines(spark: SparkSession, path: str, age_limit: int = AGE_LIMIT) -> DataFrame:
    """Under-limit respondents per country from headerless CSV survey lines."""
    return country_counts(read_headerless(spark, path, HEADERLESS_FIELDS), age_limit)


# --- gender recoding -----------------------------------------------------------------------

def recode_gender(survey: DataFrame, column: str = "Gender") -> DataFrame:
    """Replace free-text gender with Female, Male or Unknown in the same position."""
    return survey.withColumn(column, recode(column, GENDER_RULES, GENDER_DEFAULT))


def recode_gender_sql(spark: SparkSession, survey: DataFrame, column: str = "Gender") -> DataFrame:
    """The same recoding through a SQL function called from SQL text."""
    fn = register_recoder(spark)
    return survey.withColumn(column, F.expr(f"{fn}(`{column}`)"))


def survey_gender_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey with Gender recoded; all other columns unchanged."""
    return recode_gender(table(spark, data_dir, SURVEY))


SURVEY_GENDER_CLEANUP_SQL = """
SELECT * REPLACE (
  CASE WHEN regexp_matches(lower(Gender), '^f$|f.m|w.m') THEN 'Female'
       WHEN regexp_matches(lower(Gender), '^m$|ma|m.l') THEN 'Male'
       ELSE 'Unknown' END AS Gender)
FROM survey_responses
"""


def gender_by_country(survey: DataFrame) -> DataFrame:
    """Respondents per country split by recoded gender, one column per label."""
    label = recode("Gender")
    return survey.groupBy("Country").agg(
        *[F.count_if(label == F.lit(name)).alias(name) for name in ("Female", "Male", "Unknown")])


def survey_gender_country_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_by_country(table(spark, data_dir, SURVEY))


SURVEY_GENDER_COUNTRY_PIVOT_SQL = """
WITH r AS (
  SELECT Country,
         CASE WHEN regexp_matches(lower(Gender), '^f$|f.m|w.m') THEN 'Female'
              WHEN regexp_matches(lower(Gender), '^m$|ma|m.l') THEN 'Male'
              ELSE 'Unknown' END AS g
  FROM survey_responses)
SELECT Country,
       CAST(count(*) FILTER (WHERE g = 'Female') AS BIGINT) AS Female,
       CAST(count(*) FILTER (WHERE g = 'Male') AS BIGINT) AS Male,
       CAST(count(*) FILTER (WHERE g = 'Unknown') AS BIGINT) AS Unknown
FROM r GROUP BY Country
"""


# --- profiles ------------------------------------------------------------------------------

def missing_profile(df: DataFrame, marker: str = "NA") -> DataFrame:
    """Per column: row count and missing values (NULL, or ``marker`` in text columns).

    One pass computes every column's count; the wide row is then unpivoted to
    ``column_name, rows, missing``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        cond = c.isNull()
        if field.dataType.simpleString() == "string":
            cond = cond | (c == F.lit(marker))
        aggs.append(F.count_if(cond).alias(field.name))
    wide = df.agg(*aggs)
    return (wide.unpivot(["_rows"], df.columns, "column_name", "missing")
            .select("column_name", F.col("_rows").alias("rows"), F.col("missing").cast("bigint")))


def survey_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_profile(table(spark, data_dir, SURVEY))


def treatment_rate_by_country(survey: DataFrame) -> DataFrame:
    """Respondents, those answering exactly Yes to treatment, and their share."""
    return (survey.groupBy("Country")
            .agg(F.count(F.lit(1)).alias("respondents"),
                 F.count_if(F.col("treatment") == "Yes").alias("treated"))
            .withColumn("treatment_rate", F.col("treated") / F.col("respondents")))


def survey_treatment_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return treatment_rate_by_country(table(spark, data_dir, SURVEY))


SURVEY_TREATMENT_RATE_BY_COUNTRY_SQL = """
SELECT Country, count(*) AS respondents,
       count(*) FILTER (WHERE treatment = 'Yes') AS treated,
       (count(*) FILTER (WHERE treatment = 'Yes'))::DOUBLE / count(*) AS treatment_rate
FROM survey_responses GROUP BY Country
"""


def survey_age_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median age per country (rank error at most 1/10,000 of the group)."""
    survey = table(spark, data_dir, SURVEY)
    return group_quantiles(survey, ["Country"], "Age", {"median_age": 0.5})


def survey_duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions sent more than once (all 27 columns equal), with their copies."""
    dups = duplicates_with_copies(table(spark, data_dir, SURVEY))
    return dups.select("Timestamp", "Age", "Gender", "Country", "copies")


SURVEY_DUPLICATE_SUBMISSIONS_SQL = """
SELECT Timestamp, Age, Gender, Country, count(*) AS copies
FROM survey_responses
GROUP BY Timestamp, Age, Gender, Country, state, self_employed, family_history, treatment, work_interfere, no_employees, remote_work, tech_company, benefits, care_options, wellness_program, seek_help, anonymity, leave, mental_health_consequence, phys_health_consequence, coworkers, supervisor, mental_health_interview, phys_health_interview, mental_vs_physical, obs_consequence, comments
HAVING count(*) >= 2
"""


# --- treatment model -----------------------------------------------------------------------

def treatment_scores(survey: DataFrame, folds: int = 5) -> DataFrame:
    """Out-of-sample probability that a respondent answered Yes to treatment.

    Logistic regression over one-hot answers plus a plausible-age feature,
    cross-fitted over folds hashed from the whole row so copies share a fold.
    """
    prepared = (survey
                .withColumn("_label", (F.col("treatment") == "Yes").cast("int"))
                .withColumn("_age", F.when(F.col("Age").between(15, 80), F.col("Age")))
                .withColumn("_gender", recode("Gender")))
    scored = cross_fitted_scores(
        prepared, label="_label", categorical=[c for c in ANSWER_COLUMNS if c != "Gender"] + ["_gender"], numeric=["_age"],
        fold_keys=survey.columns, score="treatment_score", folds=folds)
    return scored.select("Timestamp", "Country", "treatment", "treatment_score")


def survey_treatment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return treatment_scores(table(spark, data_dir, SURVEY))


# --- answers question by question ----------------------------------------------------------

QUESTIONS = (
    "self_employed", "family_history", "treatment", "work_interfere", "no_employees", "remote_work", "tech_company",
    "benefits", "care_options", "wellness_program", "seek_help", "anonymity", "leave", "mental_health_consequence",
    "phys_health_consequence", "coworkers", "supervisor", "mental_health_interview", "phys_health_interview",
    "mental_vs_physical", "obs_consequence",
)


def answer_distribution(survey: DataFrame) -> DataFrame:
    """How many respondents gave each answer to each question, and their share.

    All questions are turned into rows and counted in one pass; counts are combined
    before the shuffle, so it carries one row per answer and task.
    """
    given = (survey.select(*QUESTIONS).unpivot([], list(QUESTIONS), "question", "answer")
             .groupBy("question", "answer").agg(F.count(F.lit(1)).alias("respondents")))
    return given.withColumn("share", F.col("respondents") / F.sum("respondents").over(Window.partitionBy("question")))


def survey_answer_distribution(spark: SparkSession, path: str) -> DataFrame:
    """The distribution of answers from survey CSV files, columns found by their names in the header."""
    return answer_distribution(read_csv_text(spark, path, multi_line=True))


SURVEY_ANSWER_DISTRIBUTION_SQL = f"""
WITH u AS (UNPIVOT (SELECT {", ".join(QUESTIONS)} FROM survey_responses) ON {", ".join(QUESTIONS)} INTO NAME question VALUE answer)
SELECT question, answer, count(*) AS respondents, count(*)::DOUBLE / (SELECT count(*) FROM survey_responses) AS share
FROM u GROUP BY question, answer
"""


def associations(survey: DataFrame, outcome: str = "treatment") -> DataFrame:
    """Chi-square, degrees of freedom and Cramer's V between each question's answers and ``outcome``.

    One pass counts the cells of all questions' tables.  Cells that nobody falls into
    have no row; together they add what the expected counts of the others leave of n.
    """
    asked = [q for q in QUESTIONS if q != outcome]
    cells = (survey.select(outcome, *asked).unpivot([outcome], asked, "question", "answer")
             .groupBy("question", "answer", outcome).agg(F.count(F.lit(1)).alias("_cell")))

    def total(*by: str) -> F.Column:
        return F.sum("_cell").over(Window.partitionBy("question", *by))
    expected = cells.withColumn("_n", total()).withColumn("_expected", total("answer") * total(outcome) / F.col("_n"))
    sums = expected.groupBy("question").agg(
        F.sum((F.col("_cell") - F.col("_expected")) ** 2 / F.col("_expected")).alias("_seen"), F.sum("_expected").alias("_all"),
        F.max("_n").alias("_n"), F.count(F.lit(1)).alias("_cells"),
        F.count_distinct(F.struct("answer")).cast("int").alias("_r"), F.count_distinct(F.struct(outcome)).cast("int").alias("_c"))
    empty = F.when(F.col("_cells") < F.col("_r") * F.col("_c"), F.col("_n") - F.col("_all")).otherwise(0.0)
    smaller = F.least("_r", "_c") - 1
    return (sums.withColumn("chi_square", F.col("_seen") + empty).withColumn("degrees", (F.col("_r") - 1) * (F.col("_c") - 1))
            .select("question", "chi_square", "degrees", F.when(F.col("degrees") > 0, F.sqrt(F.col("chi_square") / (F.col("_n") * smaller)))
                    .alias("cramers_v")))


def survey_treatment_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each question's answers go together with having sought treatment."""
    return associations(table(spark, data_dir, SURVEY))


_ASKED = ", ".join(q for q in QUESTIONS if q != "treatment")
SURVEY_TREATMENT_ASSOCIATIONS_SQL = f"""
WITH u AS (UNPIVOT (SELECT treatment, {_ASKED} FROM survey_responses) ON {_ASKED} INTO NAME question VALUE answer),
a AS (SELECT question, answer, count(*) AS na FROM u GROUP BY ALL),
t AS (SELECT question, treatment, count(*) AS nt, sum(count(*)) OVER (PARTITION BY question) AS n FROM u GROUP BY question, treatment),
c AS (SELECT question, answer, treatment, count(*) AS o FROM u GROUP BY ALL),
e AS (SELECT a.question, a.answer, t.treatment, coalesce(o, 0) AS o, na * nt / n::DOUBLE AS e, n
      FROM a JOIN t USING (question) LEFT JOIN c ON c.question = a.question AND c.answer = a.answer AND c.treatment = t.treatment),
s AS (SELECT question, sum((o - e) * (o - e) / e) AS x, count(DISTINCT answer) AS r, count(DISTINCT treatment) AS c, any_value(n) AS n FROM e GROUP BY 1)
SELECT question, x AS chi_square, CAST((r - 1) * (c - 1) AS INTEGER) AS degrees,
       CASE WHEN (r - 1) * (c - 1) > 0 THEN sqrt(x / (n * (least(r, c) - 1))) END AS cramers_v
FROM s
"""


# --- publication ---------------------------------------------------------------------------

def _with_group_size(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add ``_size``, the rows equal in the keys (NULL equals NULL); a large group stays spread over tasks."""
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).select("_size", *[F.col(k).alias(f"_of_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return rows.join(sizes, same).drop(*[f"_of_{k}" for k in keys])


def public_release(survey: DataFrame, smallest: int = 5) -> DataFrame:
    """Submissions without free text and with coarser personal data, nobody in a group of fewer than ``smallest``.

    A group shares country, age group and gender.  Countries of small groups become
    Other; submissions whose group is still small then are left out.
    """
    tens = F.floor(F.col("Age") / 10) * 10
    ages = F.when(F.col("Age").between(10, 99), F.concat(tens.cast("string"), F.lit("-"), (tens + 9).cast("string")))
    keys = ("Country", "Gender", "age_group")
    coarse = survey.distinct().select(F.trim("Country").alias("Country"), recode("Gender").alias("Gender"), ages.alias("age_group"), *QUESTIONS)
    merged = _with_group_size(coarse, keys).withColumn("Country", F.when(F.col("_size") < smallest, "Other").otherwise(F.col("Country")))
    return _with_group_size(merged.drop("_size"), keys).where(F.col("_size") >= smallest).drop("_size")


def survey_public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return public_release(table(spark, data_dir, SURVEY))


SURVEY_PUBLIC_RELEASE_SQL = f"""
WITH c AS (SELECT trim(Country) AS Country,
                  CASE WHEN regexp_matches(lower(Gender), '^f$|f.m|w.m') THEN 'Female'
                       WHEN regexp_matches(lower(Gender), '^m$|ma|m.l') THEN 'Male' ELSE 'Unknown' END AS Gender,
                  CASE WHEN Age BETWEEN 10 AND 99 THEN (Age // 10 * 10) || '-' || (Age // 10 * 10 + 9) END AS age_group, {", ".join(QUESTIONS)}
           FROM (SELECT DISTINCT * FROM survey_responses)),
o AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY Country, Gender, age_group) < 5 THEN 'Other' ELSE Country END AS Country) FROM c)
SELECT * FROM o QUALIFY count(*) OVER (PARTITION BY Country, Gender, age_group) >= 5
"""
