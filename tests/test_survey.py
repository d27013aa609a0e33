import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewater.plans import survey as S
from tidewater.session import table

ORACLE = [
    (S.survey_country_counts, S.SURVEY_COUNTRY_COUNTS_SQL),
    (S.survey_gender_cleanup, S.SURVEY_GENDER_CLEANUP_SQL),
    (S.survey_gender_country_pivot, S.SURVEY_GENDER_COUNTRY_PIVOT_SQL),
    (S.survey_treatment_rate_by_country, S.SURVEY_TREATMENT_RATE_BY_COUNTRY_SQL),
    (S.survey_duplicate_submissions, S.SURVEY_DUPLICATE_SUBMISSIONS_SQL),
    (S.survey_treatment_associations, S.SURVEY_TREATMENT_ASSOCIATIONS_SQL),
    (S.survey_public_release, S.SURVEY_PUBLIC_RELEASE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_dataframe_and_sql_text_agree(spark, odd_dir):
    survey = table(spark, odd_dir, S.SURVEY)
    a = S.country_counts(survey)
    b = S.country_counts_sql(spark, survey)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_counts_sum_to_qualifying_rows(spark, odd_dir):
    survey = table(spark, odd_dir, S.SURVEY)
    total = S.country_counts(survey).agg(F.sum("count")).first()[0]
    assert total == survey.where("Age < 40").count()


def test_recoder_rules(spark):
    rows = [("F",), ("Female",), ("Woman",), ("M",), ("Male",), ("Man",), ("msle",), ("human",),
            ("non-binary",), ("NA",), ("m ",), ("Male ",), (None,), ("ＦＥＭＡＬＥ",)]
    df = spark.createDataFrame(rows, "Gender string")
    got = [r.Gender for r in S.recode_gender(df).collect()]
    assert got == ["Female", "Female", "Female", "Male", "Male", "Male", "Male", "Male",
                   "Unknown", "Unknown", "Unknown", "Male", "Unknown", "Unknown"]
    via_sql = [r.Gender for r in S.recode_gender_sql(spark, df).collect()]
    assert via_sql == got


def test_recode_is_stable_on_its_output(spark, odd_dir):
    once = S.survey_gender_cleanup(spark, odd_dir)
    twice = S.recode_gender(once)
    assert once.where("Gender != 'Unknown'").exceptAll(twice.where("Gender != 'Unknown'")).count() == 0


def test_pivot_adds_up(spark, odd_dir):
    p = S.survey_gender_country_pivot(spark, odd_dir)
    counts = table(spark, odd_dir, S.SURVEY).groupBy("Country").count()
    bad = p.join(counts, "Country").where("Female + Male + Unknown != count")
    assert bad.count() == 0


def test_missing_profile(spark, odd_dir):
    prof = {r.column_name: (r.rows, r.missing) for r in S.survey_missing_profile(spark, odd_dir).collect()}
    survey = table(spark, odd_dir, S.SURVEY)
    assert list(prof) == survey.columns
    n = survey.count()
    assert prof["Age"] == (n, survey.where("Age IS NULL").count())
    assert prof["comments"] == (n, survey.where("comments IS NULL OR comments = 'NA'").count())


def test_age_quantiles_within_rank_error(spark, odd_dir):
    got = {r.Country: r.median_age for r in S.survey_age_quantiles_approx(spark, odd_dir).collect()}
    pdf = table(spark, odd_dir, S.SURVEY).select("Country", "Age").toPandas().dropna()
    for country, grp in pdf.groupby("Country"):
        vals = sorted(grp.Age.astype(int))
        n = len(vals)
        target = max(1, -(-n // 2))
        ok = [v for i, v in enumerate(vals, 1) if abs(i - target) <= 0.01 * n]
        assert got[country] in ok


def test_counts_from_csv_with_header(spark, odd_dir, tmp_path):
    from tidewater.sinks.files import write_csv
    survey = table(spark, odd_dir, S.SURVEY)
    write_csv(survey, str(tmp_path / "survey"), header=True)
    got = S.country_counts_from_csv(spark, str(tmp_path / "survey"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, S.country_counts(survey).collect()))


def test_associations_count_empty_cells(spark):
    rows = [("Yes", "a", "x"), ("Yes", "a", "x"), ("No", "b", "x"), ("No", "c", "x")]
    others = [q for q in S.QUESTIONS if q not in ("treatment", "leave", "benefits")]
    answers = spark.createDataFrame(rows, "treatment string, leave string, benefits string").selectExpr("*", *[f"treatment {q}" for q in others])
    got = {r.question: tuple(r)[1:] for r in S.associations(answers).collect()}
    assert got["leave"] == pytest.approx((4.0, 2, 1.0))
    assert got["benefits"] == (0.0, 0, None) and got["anonymity"] == pytest.approx((4.0, 1, 1.0))
