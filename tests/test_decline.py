"""Traits of lapsed customers and falling spending, on made-up rows and against reference SQL."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from encore.operators import decline as D
from encore.plans import loads
from encore.sources.store import Store, load_store

from tests.compare import assert_matches_sql

CASES = [
    ("lapsed_customer_traits", D.lapsed_customer_traits, D.LAPSED_CUSTOMER_TRAITS_SQL),
    ("reduced_spending", lambda s: D.reduced_spending(D.period_spending(s)), D.REDUCED_SPENDING_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, odd_dir, duck_sf, duck_odd, name, build, sql):
    assert_matches_sql(build(load_store(spark, sf_dir)), duck_sf, sql)
    assert_matches_sql(build(load_store(spark, odd_dir)), duck_odd, sql)


def _store(spark) -> Store:
    """A made-up store whose latest invoice is of 31 August 2024, so that the cutoff is 29 February."""
    invoice = [  # invoice_id, customer_id, invoice_date, total
        (1, 10, datetime(2024, 1, 1, 9), 5), (2, 10, datetime(2024, 1, 1, 9), 1), (3, 10, datetime(2024, 2, 10), 4), (3, 10, datetime(2024, 2, 10), 4),
        (4, 20, datetime(2024, 2, 29, 11, 59), 10), (5, 20, datetime(2024, 2, 29, 12), 3),  # a minute before the cutoff, and at it
        (6, 30, datetime(2023, 9, 1), None), (7, 40, datetime(2024, 8, 31, 12), 7), (8, 50, None, 9), (9, 99, datetime(2024, 1, 1), 9),
        (10, None, datetime(2024, 1, 1), 9), (11, 60, datetime(2023, 8, 31, 12), 2), (12, 60, datetime(2023, 8, 31, 11), 50),
    ]
    line = [(1, 1, 7, 2), (1, 1, 7, 2), (2, 1, 8, 1), (3, 3, 9, 2), (4, 4, 9, 1), (5, 9, 7, 1), (6, 2, 9, 0)]
    frames = {
        "invoice": spark.createDataFrame([(a, b, c, None if d is None else Decimal(d)) for a, b, c, d in invoice], "invoice_id long, customer_id long, invoice_date timestamp_ntz, total decimal(10,2)"),
        "invoice_line": spark.createDataFrame(line, "invoice_line_id long, invoice_id long, track_id long, quantity int"),
        "track": spark.createDataFrame([(7, 1), (8, 2), (9, None)], "track_id long, genre_id long"),
        "genre": spark.createDataFrame([(1, "Rock"), (2, "Jazz")], "genre_id long, name string"),
        "store_customer": spark.createDataFrame([(i, None if i == 30 else "A", 1) for i in (10, 20, 30, 40, 50, 60)], "customer_id long, country string, support_rep_id long"),
    }
    return Store(spark, frames=frames)


def test_traits_of_made_up_customers(spark):
    got = {(r.trait, r.trait_value): (r.customers, r.lapsed_customers) for r in D.lapsed_customer_traits(_store(spark)).collect()}
    assert got == {
        ("country", "A"): (3, 2), ("country", None): (1, 1),
        ("first_genre", "Rock"): (1, 1), ("first_genre", "Jazz"): (1, 1), ("first_genre", None): (3, 2),
        ("basket_size", "2"): (1, 1), ("basket_size", "1"): (1, 0), ("basket_size", None): (2, 2),  # 5 units on 3 invoices: 1.67
        ("order_gap", "0"): (2, 2), ("order_gap", None): (2, 1),  # 40 days over 2 gaps: 20
    }


def test_spending_of_made_up_customers(spark):
    spending = D.period_spending(_store(spark))
    got = {r.customer_id: (r.previous_spend, r.recent_spend, r.decline_pct) for r in D.reduced_spending(spending).collect()}
    assert got == {10: (10, 0, 100.0), 20: (10, 3, 70.0), 60: (2, 0, 100.0)}
    by_country = {r.country: (r.previous_buyers, r.spending_less) for r in D.reduced_spending_by_country(spending).collect()}
    assert by_country == {"A": (3, 3), None: (1, 0)}


def test_job_writes_both_tables(spark, odd_dir):
    result = loads.reduced_spending_customers(spark, odd_dir)
    folder = result.inputFiles()[0].rsplit("/customers/", 1)[0]
    buyers = spark.read.parquet(f"{folder}/by_country").agg({"spending_less": "sum"}).first()[0]
    assert 0 < buyers <= result.count()
