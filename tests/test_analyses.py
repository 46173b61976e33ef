"""Customer, revenue, retention and affinity analyses against their reference SQL."""

from __future__ import annotations

import re

import pytest
from encore.sources.store import load_store

from tests.compare import rows_of

AS_OF = "2026-01-01 00:00:00"


def test_reports_on_prepared_tables_equal_those_on_stored_ones(spark, odd_dir):
    """The whole report reads sales tables whose repeated rows were removed once."""
    from encore.plans import reports
    from encore.plans.business_report import business_questions_report

    done = {r.result: r for r in business_questions_report(spark, odd_dir).collect()}
    assert len(done) == 40
    for name in ("top_tracks", "country_spend_profile", "monthly_revenue", "genre_affinity", "lifetime_value"):
        direct = sorted(rows_of(getattr(reports, name)(spark, odd_dir)), key=repr)
        assert sorted(rows_of(spark.read.parquet(done[name].path)), key=repr) == direct, name


def test_sales_rows_are_dealt_into_more_parts_as_they_grow(spark, small_dir, monkeypatch):
    """A task holds a bounded number of invoices, whatever the size of the store."""
    from encore.operators import basics
    from encore.sources.store import Store, load_store

    store = load_store(spark, small_dir)
    monkeypatch.setattr(basics, "INVOICES_PER_PART", 50)
    parts = store.invoice.count() // 50 + 1
    assert parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert basics.lines(store).rdd.getNumPartitions() == basics.invoices(store).rdd.getNumPartitions() == parts


def test_whole_report_removes_shuffle_files_after_each_result(spark, small_dir, monkeypatch):
    from encore.plans import business_report

    setting, seen = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", []
    before = spark.conf.get(setting)
    job = lambda session, store: seen.append(session.conf.get(setting)) or store.genre
    monkeypatch.setattr(business_report, "ANALYSES", (("genres", "genres", job),))
    assert business_report.business_questions_report(spark, small_dir).count() == 1
    assert seen == ["true"] and spark.conf.get(setting) == before
