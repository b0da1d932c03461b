"""Physical plans: filters reach the scans, top-k avoids a global sort, no Python in batch work."""

import pytest

from orderlake.operators import analytics
from orderlake.operators.selection import Selection, apply_selection
from orderlake.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture()
def sales(spark, sf0001):
    return jobs.sales(spark, sf0001)


def test_selection_filters_reach_the_scans(sales):
    sel = Selection(start_date="2022-01-01", end_date="2022-03-31", regions=("North",), categories=("Stationery",))
    text = formatted(analytics.by_region(apply_selection(sales, sel)))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2022-01-01)" in text
    assert "EqualTo(region,North)" in text or "In(region, [North])" in text
    assert "EqualTo(category,Stationery)" in text or "In(category, [Stationery])" in text


def test_column_pruning(sales):
    text = formatted(analytics.by_region(sales))
    item_scan = [line for line in text.splitlines() if "ReadSchema" in line and "sales_amount" in line]
    assert item_scan and all("discount" not in line and "quantity" not in line for line in item_scan)


def test_no_python_in_batch_jobs(spark, sf0001):
    for name in ("kpis_job", "leaders_job", "model_customers_job", "check_order_totals_job", "compare_periods_job"):
        text = plan(getattr(jobs, name)(spark, sf0001))
        assert "EvalPython" not in text and "PythonUDF" not in text, name
