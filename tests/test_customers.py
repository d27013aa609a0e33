import pytest

from tests.oracle import assert_same_rows
from tidewater.plans import customers as C
from tidewater.plans.invoices import type_invoices

ORACLE = [(C.invoice_return_purchases, C.INVOICE_RETURN_PURCHASES_SQL), (C.invoice_cohort_retention, C.INVOICE_COHORT_RETENTION_SQL)]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_returns_take_the_latest_purchase_of_the_same_product(spark):
    lines = [("1", "a", 5, "01-03-2024 9.00", 7), ("2", "a", 1, "10-03-2024 9.00", 7), ("2", "a", 1, "10-03-2024 9.00", 7),
             ("C3", "a", -1, "10-03-2024 8.00", 7), ("C4", "a", -2, "09-03-2024 8.00", 7), ("C4", "a", -2, "09-03-2024 8.00", 7),
             ("C5", "A", -1, "11-03-2024 8.00", 7), ("C6", "a", -1, "29-02-2024 8.00", 7), ("C7", "a", -1, "11-03-2024 8.00", 8),
             ("C8", "a", -1, "11-03-2024 8.00", None), ("C9", "a", -1, None, 7), ("10", "a", 0, "11-03-2024 8.00", 7)]
    typed = type_invoices(spark.createDataFrame(lines, "InvoiceNo string, StockCode string, Quantity int, InvoiceDate string, CustomerID int"))
    got = [(r.InvoiceNo, r.purchase_date and str(r.purchase_date), r.days_between) for r in C.return_purchases(typed).collect()]
    assert sorted(got) == [("C3", "2024-03-10", 0), ("C4", "2024-03-01", 8), ("C4", "2024-03-01", 8), ("C5", None, None), ("C6", None, None),
                           ("C7", None, None)]
