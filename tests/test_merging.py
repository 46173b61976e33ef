"""Merged accounts, the clean catalogue and the wide sales table, on made-up rows and against reference SQL."""

from __future__ import annotations

import pytest
from encore.operators.basics import looked_up
from encore.plans import loads
from encore.sources.store import load_store

from tests.compare import rows_of


def _sorted(df):
    return sorted(rows_of(df), key=repr)


def test_rows_without_a_key_are_looked_up_once_and_dealt_out(spark):
    rows = spark.range(2000).selectExpr("id", "CASE WHEN id % 4 = 0 THEN id END AS key")
    parent = spark.createDataFrame([(0, "a"), (8, "b"), (None, "c")], "key long, name string")
    found = looked_up(rows, parent.hint("shuffle_hash"), "key")
    assert found.count() == 2000 and {(r.key, r.name) for r in found.where("name IS NOT NULL").collect()} == {(0, "a"), (8, "b")}
    assert "_dealt" in found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(")[1].split(")")[0]


def test_jobs_write_their_maps(spark, odd_dir):
    store = load_store(spark, odd_dir)
    for job, main, maps in (("customer_account_merge", "invoice", "merged_ids"), ("catalogue_clean_load", "catalogue", "merged_ids")):
        folder = getattr(loads, job)(spark, odd_dir).inputFiles()[0].rsplit(f"/{main}/", 1)[0]
        merged = spark.read.parquet(f"{folder}/{maps}")
        assert merged.count() > 0 and merged.where("kept_id >= id").count() == 0
        if main == "invoice":
            left = spark.read.parquet(f"{folder}/customer")
            assert left.count() + merged.count() == store.store_customer.count()
