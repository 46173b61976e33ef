"""Data-quality operators and the reporting chain against reference SQL and properties."""

from __future__ import annotations

import pytest

from encore.operators import hierarchy as H
from encore.operators import quality as Q
from encore.session import shared_dir
from encore.sources.store import Store, load_store

from tests.compare import assert_matches_sql, rows_of

FILL = {c: "unknown" for c in ("first_name", "last_name", "email", "state")}

CASES = [
    ("foreign_key_audit", lambda s: Q.foreign_key_audit(s), Q.FOREIGN_KEY_AUDIT_SQL),
    ("missing_value_profile", lambda s: Q.missing_value_profile(s.store_customer), Q.MISSING_VALUE_PROFILE_SQL),
    ("duplicate_emails", lambda s: Q.duplicate_keys(s.store_customer), Q.DUPLICATE_EMAILS_SQL),
    ("fill_missing", lambda s: Q.fill_missing(s.store_customer, FILL), Q.FILL_MISSING_CUSTOMER_FIELDS_SQL),
    (
        "deduplicate_customers",
        lambda s: Q.deduplicate(s.store_customer, ["email"], "customer_id"),
        Q.DEDUPLICATE_CUSTOMERS_SQL,
    ),
    (
        "normalize_customer_text",
        lambda s: Q.normalize_text(s.store_customer, ["city", "state", "country"]),
        Q.NORMALIZE_CUSTOMER_TEXT_SQL,
    ),
    ("duplicate_customer_candidates", lambda s: Q.duplicate_customer_candidates(s), Q.DUPLICATE_CUSTOMER_CANDIDATES_SQL),
    ("clean_customer_table", lambda s: Q.clean_customers(s)[0], Q.CLEAN_CUSTOMER_TABLE_SQL),
    ("store_quality_audit", lambda s: Q.store_quality_audit(s), Q.STORE_QUALITY_AUDIT_SQL),
    ("invoice_clean_load", lambda s: Q.clean_invoices(s)[0], Q.INVOICE_CLEAN_LOAD_SQL),
    ("invoice_line_clean_load", lambda s: Q.clean_invoice_lines(s)[0], Q.INVOICE_LINE_CLEAN_LOAD_SQL),
    ("employee_hierarchy", lambda s: H.employee_hierarchy(s), H.EMPLOYEE_HIERARCHY_SQL),
    ("support_rep_team_revenue", lambda s: H.support_rep_team_revenue(s), H.SUPPORT_REP_TEAM_REVENUE_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_scale_data(spark, sf_dir, duck_sf, name, build, sql):
    shared_dir(spark)
    assert_matches_sql(build(load_store(spark, sf_dir)), duck_sf, sql)


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, build, sql):
    shared_dir(spark)
    assert_matches_sql(build(load_store(spark, odd_dir)), duck_odd, sql)


def test_remedies_are_idempotent(spark, odd_dir):
    store = load_store(spark, odd_dir)
    cust = store.store_customer
    for once_fn in (
        lambda df: Q.fill_missing(df, FILL),
        lambda df: Q.deduplicate(df, ["email"], "customer_id"),
        lambda df: Q.normalize_text(df, ["city", "state", "country"]),
    ):
        once = once_fn(cust)
        assert sorted(rows_of(once_fn(once)), key=repr) == sorted(rows_of(once), key=repr)
    clean, _ = Q.clean_customers(store)
    again, dropped = Q.clean_customers(store.with_table("store_customer", clean))
    assert sorted(rows_of(again), key=repr) == sorted(rows_of(clean), key=repr)
    assert dropped.count() == 0


def test_cleaned_customers_keep_one_row_per_mailbox(spark, odd_dir):
    clean, dropped = Q.clean_customers(load_store(spark, odd_dir))
    emails = [r.email for r in clean.collect() if r.email != "unknown"]
    assert len(emails) == len(set(emails))
    kept = {r.customer_id for r in clean.collect()}
    assert all(r.kept_customer_id in kept and r.kept_customer_id < r.customer_id for r in dropped.collect())


def test_add_column_keeps_rows_and_adds_nulls(spark, odd_dir):
    album = load_store(spark, odd_dir).album
    grown = Q.add_column(album)
    assert grown.columns == album.columns + ["ReleaseYear"]
    assert dict(grown.dtypes)["ReleaseYear"] == "int"
    assert sorted(rows_of(grown.drop("ReleaseYear")), key=repr) == sorted(rows_of(album), key=repr)
    assert grown.where("ReleaseYear IS NOT NULL").count() == 0


def test_add_column_rejects_existing_name_in_any_case(spark, small_dir):
    album = Q.add_column(load_store(spark, small_dir).album)
    with pytest.raises(ValueError):
        Q.add_column(album, "releaseyear")


def test_add_table_column_alters_a_catalog_table(spark, small_dir, tmp_path):
    name = f"album_{tmp_path.name.replace('-', '_')}"
    load_store(spark, small_dir).album.write.option("path", str(tmp_path / "album")).saveAsTable(name)
    grown = Q.add_table_column(spark, name)
    assert spark.table(name).columns == grown.columns
    assert grown.where("ReleaseYear IS NOT NULL").count() == 0
    assert grown.count() == load_store(spark, small_dir).album.count()
    with pytest.raises(ValueError):
        Q.add_table_column(spark, name, "RELEASEYEAR")
    assert spark.table(name).columns == grown.columns


def test_orphan_rows_match_audit_counts(spark, odd_dir):
    store = load_store(spark, odd_dir)
    audit = {(r.child_table, r.child_column): r.orphan_rows for r in Q.foreign_key_audit(store).collect()}
    found = {}
    for r in Q.orphan_rows(store).groupBy("child_table", "child_column").count().collect():
        found[(r.child_table, r.child_column)] = r["count"]
    assert {k: v for k, v in audit.items() if v} == found


def test_clean_loads_partition_all_ids(spark, odd_dir):
    store = load_store(spark, odd_dir)
    for clean, rejected, table, key in (
        (*Q.clean_invoices(store), store.invoice, "invoice_id"),
        (*Q.clean_invoice_lines(store), store.invoice_line, "invoice_line_id"),
    ):
        a = {r[0] for r in clean.select(key).collect()}
        b = {r[0] for r in rejected.select(key).collect()}
        assert not a & b
        assert a | b == {r[0] for r in table.select(key).distinct().collect()}
        assert rejected.where("reason IS NULL").count() == 0


def test_audit_from_stored_checks_equals_direct_audit(spark, odd_dir, tmp_path):
    store = load_store(spark, odd_dir)
    path = str(tmp_path / "key_checks")
    Q.key_checks(store).write.parquet(path)
    stored = spark.read.parquet(path)
    direct = sorted(tuple(r) for r in Q.foreign_key_audit(store).collect())
    assert sorted(tuple(r) for r in Q.foreign_key_audit(store, checks=stored).collect()) == direct
    assert len(direct) == 11
    orphans = Q.orphan_rows(store).select("child_table", "child_column", "key", "row")
    again = Q.orphan_rows(store, checks=stored).select("child_table", "child_column", "key", "row")
    assert orphans.exceptAll(again).count() == 0 and again.exceptAll(orphans).count() == 0


def test_clean_line_load_writes_both_outcomes_in_one_table(spark, odd_dir):
    from encore.plans import loads

    clean = loads.invoice_line_clean_load(spark, odd_dir)
    _, rejected = Q.clean_invoice_lines(load_store(spark, odd_dir))
    folder = clean.inputFiles()[0].rsplit("/outcome=", 1)[0]
    quarantine = spark.read.parquet(folder).where("outcome = 'quarantine'")
    assert quarantine.count() == rejected.count() > 0
    assert quarantine.where("reason IS NULL").count() == 0
    assert clean.columns == load_store(spark, odd_dir).invoice_line.columns


def test_orphans_found_from_dangling_keys_alone(spark, odd_dir):
    store = load_store(spark, odd_dir)
    few = Q.dangling_keys(Q.key_checks(store))
    assert few.where("found OR key IS NULL").isEmpty()
    assert sorted(rows_of(Q.orphan_rows(store, checks=few)), key=repr) == sorted(rows_of(Q.orphan_rows(store)), key=repr)


def test_lines_stay_in_place_when_their_tracks_are_checked(spark, tmp_path):
    track = spark.range(1, 200_001).selectExpr("id AS track_id", "id % 5 AS genre_id")
    line = [(1, 1, 7, 1), (1, 1, 7, 1), (2, 1, 200_001, 1), (3, 2, 8, 1), (4, 1, None, 1), (5, 1, 9, None)]
    frames = {
        "invoice": spark.createDataFrame([(1,)], "invoice_id long"),
        "invoice_line": spark.createDataFrame(line, "invoice_line_id long, invoice_id long, track_id long, unit_price int"),
        "track": track,
    }
    for name, table in frames.items():
        table.write.parquet(f"{tmp_path}/{name}")
    store = Store(spark, frames={name: spark.read.parquet(f"{tmp_path}/{name}") for name in frames})
    Q.exceptional_tracks(store).write.parquet(f"{tmp_path}/exceptions")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")  # less than all track ids
    try:
        tagged = Q.tag_invoice_lines(store, spark.read.parquet(f"{tmp_path}/exceptions"))
        assert "hashpartitioning(track_id" not in tagged._jdf.queryExecution().executedPlan().toString()
        reasons = {r.invoice_line_id: r.reason for r in tagged.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert reasons == {1: None, 2: "unknown track_id", 3: "unknown invoice_id", 4: "unknown track_id", 5: "missing unit_price"}
