"""Purchase histories, customer scores, charged revenue and weekly charts against reference SQL and made-up rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from encore.operators import activity as A
from encore.operators import charges as C
from encore.sources.schemas import TABLES
from encore.sources.store import Store, load_store

from tests.compare import assert_matches_sql, duckdb_views

CASES = [
    ("customer_month_history", A.customer_month_history, A.CUSTOMER_MONTH_HISTORY_SQL),
    ("customer_rfm_scores", A.customer_rfm_scores, A.CUSTOMER_RFM_SCORES_SQL),
    ("charged_revenue_by_line", C.charged_revenue_by_line, C.CHARGED_REVENUE_BY_LINE_SQL),
    ("weekly_track_chart", C.weekly_track_chart, C.WEEKLY_TRACK_CHART_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, odd_dir, duck_odd, name, build, sql):
    assert_matches_sql(build(load_store(spark, small_dir)), duckdb_views(small_dir, TABLES), sql)
    assert_matches_sql(build(load_store(spark, odd_dir)), duck_odd, sql)


def _store(spark, lines: list[tuple], totals: dict[int, str | None]) -> Store:
    """A made-up store; lines are (line id, invoice id, price, quantity), and invoice i belongs to customer i."""
    money = lambda v: None if v is None else Decimal(v)
    return Store(spark, frames={
        "invoice_line": spark.createDataFrame(
            [(a, b, 1, money(p), q) for a, b, p, q in lines], "invoice_line_id long, invoice_id long, track_id long, unit_price decimal(10,2), quantity int"
        ),
        "invoice": spark.createDataFrame(
            [(i, i, datetime(2024, 5, 1), "A", money(t)) for i, t in totals.items()],
            "invoice_id long, customer_id long, invoice_date timestamp_ntz, billing_country string, total decimal(10,2)",
        ),
        "store_customer": spark.createDataFrame([(i,) for i in totals], "customer_id long"),
    })


def test_missing_cents_go_to_the_lines_that_lost_most(spark):
    lines = [
        (1, 1, "1.00", 1), (2, 1, "1.00", 1), (3, 1, "1.00", 1), (3, 1, "1.00", 1),  # a line delivered twice
        (4, 2, None, 1), (5, 2, "1.00", 0), (6, 3, "1.00", 1), (7, 9, "1.00", 1), (8, None, "1.00", 1), (9, 4, "0.99", 2), (10, 4, "1.29", 1),
    ]
    got = {r[0]: r[4] for r in C.charged_revenue_by_line(_store(spark, lines, {1: "2.00", 2: "0.05", 3: None, 4: "3.27", 5: "7.00"})).collect()}
    cents = {1: 67, 2: 67, 3: 66, 4: 3, 5: 2, 9: 198, 10: 129}
    assert got == {i: Decimal(cents[i]) / 100 if i in cents else None for i in range(1, 11)}
