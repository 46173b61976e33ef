"""Catalogue-health analyses against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from encore.operators import catalogue as K
from encore.sources.store import load_store

from tests.compare import assert_matches_sql, rows_of

CASES = [
    ("playlist_coverage", K.playlist_coverage, K.PLAYLIST_COVERAGE_SQL),
    ("media_type_revenue", K.media_type_revenue, K.MEDIA_TYPE_REVENUE_SQL),
    ("track_price_realization", K.track_price_realization, K.TRACK_PRICE_REALIZATION_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_scale_data(spark, sf_dir, duck_sf, name, build, sql):
    assert_matches_sql(build(load_store(spark, sf_dir)), duck_sf, sql)


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, build, sql):
    assert_matches_sql(build(load_store(spark, odd_dir)), duck_odd, sql)


def test_coverage_counts_are_nested(spark, sf_dir):
    df = K.playlist_coverage(load_store(spark, sf_dir))
    for r in df.collect():
        assert r.sold_playlisted_tracks <= min(r.playlisted_tracks, r.sold_tracks)
        assert max(r.playlisted_tracks, r.sold_tracks) <= r.catalogue_tracks
        assert r.playlisted_revenue <= r.line_revenue


def test_realization_splits_lines(spark, sf_dir):
    df = K.track_price_realization(load_store(spark, sf_dir))
    for r in df.collect():
        assert r.lines_below_list + r.lines_above_list <= r.lines
        assert r.revenue_difference == r.charged_revenue - r.list_revenue


def _tiny_store(spark):
    """A hand-built store: a copied line, a line of an unknown invoice, a track of an unknown media type."""
    from decimal import Decimal as D

    from encore.sources.schemas import SCHEMAS
    from encore.sources.store import Store

    def frame(name, rows):
        fields = SCHEMAS[name].fieldNames()
        return spark.createDataFrame([dict(zip(fields, r)) for r in rows], SCHEMAS[name])

    tables = {
        "media_type": frame("media_type", [(1, "Audio"), (2, "Video")]),
        "track": frame(
            "track",
            [
                (10, "a", None, 1, None, None, 1000, None, D("0.99")),
                (11, "b", None, 2, None, None, 1000, None, D("1.99")),
                (12, "c", None, 9, None, None, 1000, None, D("0.99")),
            ],
        ),
        "invoice": frame(
            "invoice",
            [
                (100, 1, None, None, None, None, "USA", None, D("5.00")),
                (100, 1, None, None, None, None, "USA", None, D("5.00")),
                (101, 1, None, None, None, None, None, None, D("1.00")),
            ],
        ),
        "invoice_line": frame(
            "invoice_line",
            [
                (1, 100, 10, D("0.99"), 2),
                (1, 100, 10, D("0.99"), 2),
                (2, 100, 11, D("1.50"), 1),
                (3, 101, 10, None, 1),
                (4, 999, 10, D("0.99"), 1),
                (5, 100, 12, D("0.99"), 1),
            ],
        ),
    }
    return Store(spark, frames=tables)


def test_media_revenue_on_built_rows(spark):
    got = sorted(rows_of(K.media_type_revenue(_tiny_store(spark))), key=lambda r: (r[0], r[2] is None))
    want = sorted(
        [
            (("n", 1.0, "1"), "Audio", "USA", ("n", 1.0, "1"), ("n", 2.0, "2"), ("n", 1.98, "1.98")),
            (("n", 1.0, "1"), "Audio", None, ("n", 1.0, "1"), ("n", 1.0, "1"), None),
            (("n", 2.0, "2"), "Video", "USA", ("n", 1.0, "1"), ("n", 1.0, "1"), ("n", 1.5, "1.5")),
        ],
        key=lambda r: (r[0], r[2] is None),
    )
    assert got == want


def test_realization_on_built_rows(spark):
    got = {r.track_id: r for r in K.track_price_realization(_tiny_store(spark)).collect()}
    assert set(got) == {10, 11, 12}
    assert (got[10].lines, got[10].units, got[10].lines_below_list) == (2, 3, 0)
    assert (got[11].lines_below_list, got[11].lines_above_list, str(got[11].revenue_difference)) == (1, 0, "-0.49")
