"""Stored tables that do not fit their declared schema are refused, and cleaning keeps to its columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from encore.operators.quality import clean_customers
from encore.sources.store import SchemaMismatch, load_store


@pytest.mark.parametrize(
    "change, message",
    [(lambda df: df.drop("title"), "missing column title"), (lambda df: df.withColumn("title", F.lit(1)), "column title is int")],
)
def test_missing_and_mistyped_columns_are_named(spark, small_dir, tmp_path, change, message):
    change(spark.read.parquet(f"{small_dir}/album.parquet")).write.parquet(f"{tmp_path}/album.parquet")
    with pytest.raises(SchemaMismatch, match=message):
        load_store(spark, str(tmp_path)).album


def test_placeholder_is_kept_only_where_it_is_filled_in(spark, small_dir):
    store = load_store(spark, small_dir)
    one = store.store_customer.limit(1).withColumns({c: F.lit("unknown") for c in ("city", "state", "country")})
    row = clean_customers(store.with_table("store_customer", one))[0].first()
    assert (row["city"], row["state"], row["country"]) == ("UNKNOWN", "unknown", "UNKNOWN")
