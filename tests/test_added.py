import pytest

from tests.oracle import assert_same_rows
from tidewater.plans import flights as FL
from tidewater.plans import invoices as I
from tidewater.plans import weblogs as W

ORACLE = [
    (FL.flight_arrival_delay_by_carrier, FL.FLIGHT_ARRIVAL_DELAY_BY_CARRIER_SQL),
    (W.access_log_crawler_share_by_day, W.ACCESS_LOG_CRAWLER_SHARE_BY_DAY_SQL),
    (I.invoice_new_customers_by_month, I.INVOICE_NEW_CUSTOMERS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
