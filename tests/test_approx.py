"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

from encore.operators import approx as X
from encore.sources.store import load_store

from tests.compare import rows_of


def _exact(con, sql):
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


def _check_distinct(df, con, sql):
    got = {r[0]: r[1] for r in df.collect()}
    want = _exact(con, sql)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_distinct_buyers_within_five_percent(spark, odd_dir, duck_odd, sf_dir, duck_sf):
    for folder, con in ((odd_dir, duck_odd), (sf_dir, duck_sf)):
        store = load_store(spark, folder)
        _check_distinct(X.approx_distinct_buyers_by_country(store), con, X.EXACT_DISTINCT_BUYERS_BY_COUNTRY_SQL)
        _check_distinct(X.approx_monthly_active_customers(store), con, X.EXACT_MONTHLY_ACTIVE_CUSTOMERS_SQL)


def test_heavy_tracks_reported_with_close_shares(spark, odd_dir, duck_odd):
    got = {r[0]: r[1] for r in X.approx_top_tracks(load_store(spark, odd_dir)).collect()}
    exact = _exact(duck_odd, X.EXACT_TRACK_SHARES_SQL)
    assert {t for t, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[t] >= 0.005 and abs(got[t] - exact[t]) <= 0.001 for t in got)


def test_quantiles_are_totals_near_their_rank(spark, odd_dir, duck_odd):
    totals: dict = {}
    for country, total in duck_odd.execute(X.INVOICE_TOTALS_SQL).fetchall():
        totals.setdefault(country, []).append(total)
    rows = X.approx_invoice_total_quantiles(load_store(spark, odd_dir)).collect()
    assert {r.billing_country for r in rows} == set(totals)
    for r in rows:
        values = sorted(totals[r.billing_country])
        n = len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.billing_country, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (r.billing_country, q, v)


def test_estimates_have_stated_types(spark, small_dir):
    store = load_store(spark, small_dir)
    assert X.approx_invoice_total_quantiles(store).schema.simpleString() == (
        "struct<billing_country:string,p50:decimal(10,2),p90:decimal(10,2),p99:decimal(10,2)>"
    )
    assert rows_of(X.approx_top_tracks(store)) is not None
