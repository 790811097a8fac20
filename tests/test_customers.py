import pytest

from compare import assert_same, duck
from conftest import sf_dir
from relsnap.plans import customers as c

JOBS = [
    (c.customer_balance_job, c.CUSTOMER_BALANCE_SQL),
    (c.credit_limit_breaches_job, c.CREDIT_LIMIT_BREACHES_SQL),
    (c.payments_monthly_job, c.PAYMENTS_MONTHLY_SQL),
    (c.customer_rfm_job, c.CUSTOMER_RFM_SQL),
    (c.cohort_retention_job, c.COHORT_RETENTION_SQL),
    (c.customers_without_orders_job, c.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (c.never_ordered_products_job, c.NEVER_ORDERED_PRODUCTS_SQL),
    (c.order_totals_job, c.ORDER_TOTALS_SQL),
    (c.late_rows_report_job, c.LATE_ROWS_REPORT_SQL),
    (c.shipping_performance_job, c.SHIPPING_PERFORMANCE_SQL),
    (c.open_orders_overdue_job, c.OPEN_ORDERS_OVERDUE_SQL),
    (c.orders_by_status_job, c.ORDERS_BY_STATUS_SQL),
    (c.inventory_cover_job, c.INVENTORY_COVER_SQL),
    (c.product_margin_by_line_job, c.PRODUCT_MARGIN_BY_LINE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_report_matches_reference_sql(spark, sf, job, sql):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)
