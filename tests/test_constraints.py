"""The load that enforces all keys, against reference SQL and on its own result."""

from __future__ import annotations

from encore.operators import constraints
from encore.operators.constraints import CONSTRAINED_STORE_LOAD_SQL
from encore.plans import loads
from encore.sources.schemas import TABLES
from encore.sources.store import Store

from tests.compare import assert_matches_sql, duckdb_views


def test_load_matches_sql_and_its_copy_needs_no_change(spark, small_dir, odd_dir, duck_odd):
    assert_matches_sql(loads.constrained_store_load(spark, small_dir), duckdb_views(small_dir, TABLES), CONSTRAINED_STORE_LOAD_SQL)
    counts = loads.constrained_store_load(spark, odd_dir)
    assert_matches_sql(counts, duck_odd, CONSTRAINED_STORE_LOAD_SQL)
    out = counts.inputFiles()[0].rsplit("/counts/", 1)[0]
    emptied = spark.read.parquet(f"{out}/emptied_keys")
    assert emptied.count() == counts.agg({"cleared_keys": "sum"}).first()[0] > 0
    assert emptied.where("old_value IS NULL OR row_id IS NULL").count() == 0
    again = loads.constrained_store_load(spark, f"{out}/store")
    assert again.where("repeated_rows + rejected_rows + cleared_keys > 0").count() == 0
    assert {r[0]: r["stored_rows"] for r in again.collect()} == {r[0]: r["kept_rows"] for r in counts.collect()}


def test_lines_stay_in_place_when_their_keys_are_checked(spark, tmp_path):
    line = [(1, 1, 7), (1, 1, 7), (2, 1, 200_001), (3, 2, 8), (4, None, None), (5, 2, 200_001)]
    frames = {
        "invoice": spark.range(1, 2).toDF("invoice_id"),
        "track": spark.range(1, 200_001).toDF("track_id"),
        "invoice_line": spark.createDataFrame(line, "invoice_line_id long, invoice_id long, track_id long"),
    }
    for name, table in frames.items():
        table.write.parquet(f"{tmp_path}/{name}")
    store = Store(spark, frames={name: spark.read.parquet(f"{tmp_path}/{name}") for name in frames})
    constraints.dangling_values(store, store, "invoice_line").write.parquet(f"{tmp_path}/dangling")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")  # less than all track ids
    try:
        checked = constraints.checked_rows(store, spark.read.parquet(f"{tmp_path}/dangling"), "invoice_line")
        assert "hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()  # so few invoices are one part
        broken = {r.invoice_line_id: r.broken for r in checked.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert broken == {1: [], 2: ["track_id"], 3: ["invoice_id"], 4: [], 5: ["invoice_id", "track_id"]}
