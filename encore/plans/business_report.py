"""The whole set of store analyses as one job, each result written to its own folder.

The two sales tables are first written without their repeated rows, and every
report reads those copies.  Results are independent, so several are computed at once from a small
thread pool: Spark runs jobs submitted from different threads concurrently,
which keeps the cluster busy while small results finish.

The shuffle files of a report are removed as soon as it is written. Spark would
otherwise keep those of all reports until its driver happens to collect garbage,
which fills the disks long before the last report.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from encore.operators.basics import invoices, lines
from encore.plans import reports as R
from encore.session import run_dir
from encore.sources.store import Store, load_store

# The analyses, grouped by the business question they answer.
ANALYSES = (
    ("best sellers", "top_tracks", R.top_tracks),
    ("best sellers", "top_tracks_in_market", R.top_tracks_in_market),
    ("best sellers", "top_artists", R.top_artists),
    ("best sellers", "top_artists_in_market", R.top_artists_in_market),
    ("best sellers", "top_tracks_by_country", R.top_tracks_by_country),
    ("best sellers", "album_promotion_picks", R.album_promotion_picks),
    ("best sellers", "album_promotion_best", R.album_promotion_best),
    ("genres and artists", "genre_artist_share", R.genre_artist_share),
    ("genres and artists", "genre_share", R.genre_share),
    ("genres and artists", "genre_ranking", R.genre_ranking),
    ("genres and artists", "genre_ranking_all_markets", R.genre_ranking_all_markets),
    ("genres and artists", "market_genre_comparison", R.market_genre_comparison),
    ("genres and artists", "monthly_genre_revenue", R.monthly_genre_revenue),
    ("baskets", "genre_affinity", R.genre_affinity),
    ("baskets", "genre_affinity_baskets", R.genre_affinity_baskets),
    ("baskets", "artist_affinity", R.artist_affinity),
    ("baskets", "album_affinity", R.album_affinity),
    ("top customers", "top_customers_by_country", R.top_customers_by_country),
    ("top customers", "top_track_per_customer", R.top_track_per_customer),
    ("top customers", "purchase_patterns", R.purchase_patterns),
    ("top customers", "multi_genre_customers", R.multi_genre_customers),
    ("top customers", "lifetime_value", R.lifetime_value),
    ("top customers", "customer_top_genre", R.customer_top_genre),
    ("top customers", "support_rep_value", R.support_rep_value),
    ("geography", "customer_locations", R.customer_locations),
    ("geography", "revenue_by_location", R.revenue_by_location),
    ("geography", "country_spend_profile", R.country_spend_profile),
    ("geography", "country_spend_per_invoice", R.country_spend_per_invoice),
    ("geography", "regional_churn", R.regional_churn),
    ("trends", "monthly_revenue", R.monthly_revenue),
    ("trends", "monthly_active_customers", R.monthly_active_customers),
    ("trends", "acquisition_cohort_retention", R.acquisition_cohort_retention),
    ("baskets", "basket_size_distribution", R.basket_size_distribution),
    ("retention", "churn_rate", R.churn_rate),
    ("retention", "churn_rate_lapsed", R.churn_rate_lapsed),
    ("retention", "inactive_customers", R.inactive_customers),
    ("retention", "tenure_cohort_behavior", R.tenure_cohort_behavior),
    ("retention", "risk_segments", R.risk_segments),
    ("retention", "campaign_impact", R.campaign_impact),
    ("retention", "customer_next_purchase_gap", R.customer_next_purchase_gap),
)


def _prepared(store: Store, path: str) -> Store:
    """The store with invoices and lines written once, without repeated rows."""
    frames = {}
    for name, rows in (("invoice", invoices(store)), ("invoice_line", lines(store))):
        rows.write.mode("errorifexists").parquet(f"{path}/{name}.parquet")
        frames[name] = store.spark.read.schema(rows.schema).parquet(f"{path}/{name}.parquet")
    return Store(store.spark, store.source, store.fmt, frames, unique=frames)


def business_questions_report(spark: SparkSession, root: str, parallel: int = 4) -> DataFrame:
    """Write every analysis of the store at ``root``; return one row per result set.

    Columns: ``question, result, rows, path``.
    """
    out = run_dir(spark, "business_questions_report")
    session = spark.newSession()  # so that the caller's settings stay as they are
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    store = _prepared(load_store(session, root), f"{out}/sales_tables")

    def run(item):
        question, name, job = item
        path = f"{out}/{name}"
        job(session, store).write.mode("errorifexists").parquet(path)
        return question, name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        done = list(pool.map(run, ANALYSES))
    return spark.createDataFrame(done, "question string, result string, rows bigint, path string")
