"""Properties of physical plans that a result comparison cannot see."""

import pytest

from tidewater.plans import events, flights, invoices, orders, people, survey, weblogs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark, sf001):
    plan = _plan(survey.survey_country_counts(spark, sf001))
    assert "LessThan(Age,40)" in plan
    assert "ReadSchema: struct<Age:int,Country:string>" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(invoices.invoice_top_products_per_country(spark, sf001))


def test_top_k_is_a_bounded_sort(spark, sf001):
    plan = _plan(flights.flight_top_cancelled_cities(spark, sf001))
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


@pytest.mark.parametrize("job", [
    survey.survey_country_counts, survey.survey_gender_cleanup, flights.flight_route_labels,
    events.event_date_parsing, weblogs.access_log_records, weblogs.referrer_site_counts,
    people.people_birthdays, invoices.invoice_totals, invoices.invoice_values, invoices.invoice_running_total,
    orders.order_product_lookup, weblogs.access_log_sessions, flights.flight_route_summary,
], ids=lambda j: j.__name__)
def test_no_python_in_builtin_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_no_cross_or_nested_loop_joins(spark, sf001):
    for job in (flights.flight_late_reports, flights.flight_orphan_actuals, orders.order_price_vs_list,
                orders.products_never_ordered, invoices.invoice_product_pairs):
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
