"""Jobs that write tables: audits with side tables, clean loads, streams and model scores.

Each run writes under its own new folder beside the shared checkpoint folder
(see :func:`encore.session.run_dir`) and returns its main table read back
from what it wrote, so callers see exactly the stored result.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from encore.operators import activity, charges, constraints, decline, merging, models, quality, sales
from encore.plans.reports import PLACEHOLDER
from encore.session import run_dir, shared_dir
from encore.sources.store import Store, load_store, table_path
from encore.streaming import jobs as streams


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_metrics(spark: SparkSession, metrics: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(metrics, sort_keys=True),)], "metrics string").coalesce(1).write.mode(
        "errorifexists"
    ).json(path)


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """The relationship audit; the orphan child rows go to an ``orphans`` side table."""
    out = run_dir(spark, "foreign_key_audit")
    store = load_store(spark, root)
    checks = _write(quality.key_checks(store), f"{out}/key_checks")
    dangling = _write(quality.dangling_keys(checks), f"{out}/dangling_keys")
    quality.orphan_rows(store, checks=dangling).write.mode("errorifexists").parquet(f"{out}/orphans")
    return _write(quality.foreign_key_audit(store, checks=checks), f"{out}/audit")


def store_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """The 16-check report, with failing customer rows and orphan rows as side tables."""
    out = run_dir(spark, "store_quality_audit")
    store = load_store(spark, root)
    checks = _write(quality.key_checks(store), f"{out}/key_checks")
    quality.customer_quality_failures(store).write.mode("errorifexists").parquet(f"{out}/failing_customers")
    dangling = _write(quality.dangling_keys(checks), f"{out}/dangling_keys")
    quality.orphan_rows(store, checks=dangling).write.mode("errorifexists").parquet(f"{out}/orphans")
    return _write(quality.store_quality_audit(store, checks=checks), f"{out}/report")


def clean_customer_table(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned customer table; dropped duplicates go to a side table with the kept id."""
    out = run_dir(spark, "clean_customer_table")
    clean, dropped = quality.clean_customers(load_store(spark, root), PLACEHOLDER)
    dropped.write.mode("errorifexists").parquet(f"{out}/dropped_duplicates")
    return _write(clean, f"{out}/customer")


def _write_tagged(tagged: DataFrame, path: str) -> DataFrame:
    """Write a tagged table in one pass, split into ``outcome=accepted`` and ``outcome=quarantine``.

    Both outcomes come from the same single computation of the checks; the
    accepted rows, without ``reason``, are read back from their partition.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    tagged.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    stored = StructType([*tagged.schema.fields, StructField("outcome", StringType(), True)])
    accepted = tagged.sparkSession.read.schema(stored).parquet(path).where(F.col("outcome") == "accepted")
    return accepted.select([c for c in tagged.columns if c != "reason"])


def invoice_clean_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean invoice headers; rejected headers land beside them with a reason."""
    out = run_dir(spark, "invoice_clean_load")
    return _write_tagged(quality.tag_invoices(load_store(spark, root)), f"{out}/invoice")


def invoice_line_clean_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean invoice lines; rejected lines land beside them with a reason."""
    out = run_dir(spark, "invoice_line_clean_load")
    store = load_store(spark, root)
    exceptions = _write(quality.exceptional_tracks(store), f"{out}/exceptional_tracks")
    return _write_tagged(quality.tag_invoice_lines(store, exceptions), f"{out}/invoice_line")


def customer_account_merge(spark: SparkSession, root: str) -> DataFrame:
    """Invoices under the kept account of their customer; accounts and merged ids land beside them."""
    out = run_dir(spark, "customer_account_merge")
    store = load_store(spark, root)
    merged = _write(merging.merged_customers(store), f"{out}/merged_ids")
    merging.customer_accounts(store, merged).write.mode("errorifexists").parquet(f"{out}/customer")
    return _write(merging.account_invoices(store, merged), f"{out}/invoice")


def catalogue_clean_load(spark: SparkSession, root: str) -> DataFrame:
    """Tracks with their album, artist and genre, respelled ones merged; merged ids land beside them."""
    out = run_dir(spark, "catalogue_clean_load")
    store = load_store(spark, root)
    merged = _write(merging.merged_names(store), f"{out}/merged_ids")
    return _write(merging.clean_catalogue(store, merged), f"{out}/catalogue")


def sales_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """The wide sales table, one row per invoice line, as the source of reports and spreadsheets."""
    return _write(sales.sales_lines(load_store(spark, root)), f"{run_dir(spark, 'sales_fact_load')}/sales")


def reduced_spending_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers who spend less than before; how many of a country's buyers do lands beside them."""
    out = run_dir(spark, "reduced_spending_customers")
    spending = _write(decline.period_spending(load_store(spark, root)), f"{out}/spending")
    decline.reduced_spending_by_country(spending).write.mode("errorifexists").parquet(f"{out}/by_country")
    return _write(decline.reduced_spending(spending), f"{out}/customers")


def customer_month_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's purchases month by month, as a table for churn analysis and model training."""
    return _write(activity.customer_month_history(load_store(spark, root)), f"{run_dir(spark, 'customer_month_history')}/history")


def charged_revenue_by_line(spark: SparkSession, root: str) -> DataFrame:
    """What was really paid for every line; invoices whose total reaches no line land beside it."""
    out = run_dir(spark, "charged_revenue_by_line")
    store = load_store(spark, root)
    charges.invoices_without_lines(store).write.mode("errorifexists").parquet(f"{out}/invoices_without_lines")
    return _write(charges.charged_revenue_by_line(store), f"{out}/lines")


def constrained_store_load(spark: SparkSession, root: str) -> DataFrame:
    """A copy of the store whose keys all hold, in ``store``; rejected rows and emptied keys land beside it."""
    out = run_dir(spark, "constrained_store_load")
    store, copy = load_store(spark, root), Store(spark, f"{out}/store")
    counts = None
    for name in constraints.LOAD_ORDER:
        dangling = _write(constraints.dangling_values(store, copy, name), f"{out}/dangling_values/{name}")
        checked = _write(constraints.checked_rows(store, dangling, name), f"{out}/checked/{name}")
        constraints.kept_rows(name, checked).write.mode("errorifexists").parquet(table_path(f"{out}/store", name))
        if name in constraints.NEEDED:
            constraints.rejected_rows(name, checked).write.mode("errorifexists").parquet(f"{out}/rejected/{name}")
        if name in constraints.EMPTIED:
            constraints.emptied_keys(name, checked).write.mode("append").parquet(f"{out}/emptied_keys")
        row = constraints.load_counts(store, name, checked)
        counts = row if counts is None else counts.unionByName(row)
    return _write(counts, f"{out}/counts")


def invoice_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "invoice_stream_ingest")
    return streams.ingest_table(spark, root, "invoice", "invoice_id", f"{out}/target", f"{out}/checkpoint")


def invoice_line_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "invoice_line_stream_ingest")
    return streams.ingest_table(
        spark, root, "invoice_line", "invoice_line_id", f"{out}/target", f"{out}/checkpoint"
    )


def monthly_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "monthly_revenue_stream")
    return streams.monthly_revenue_stream(spark, root, f"{out}/target", f"{out}/checkpoint")


def track_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "track_sales_stream")
    return streams.track_sales_stream(spark, root, f"{out}/target", f"{out}/checkpoint")


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Churn scores, written with the achieved area under the ROC curve."""
    out = run_dir(spark, "churn_prediction")
    shared_dir(spark)
    scores, metrics = models.churn_prediction(load_store(spark, root))
    _write_metrics(spark, metrics, f"{out}/metrics")
    return _write(scores, f"{out}/scores")


def lifetime_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer spend forecast, with a per-segment summary and held-out error."""
    out = run_dir(spark, "lifetime_value_forecast")
    shared_dir(spark)
    forecast, metrics = models.lifetime_value_forecast(load_store(spark, root))
    _write_metrics(spark, metrics, f"{out}/metrics")
    result = _write(forecast, f"{out}/forecast")
    models.segment_summary(result).write.mode("errorifexists").parquet(f"{out}/segments")
    return result


def track_recommendations(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "track_recommendations")
    shared_dir(spark)
    return _write(models.track_recommendations(load_store(spark, root)), f"{out}/recommendations")
