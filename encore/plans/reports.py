"""The store's standard reports, each a job of ``(spark, root)`` returning a DataFrame.

``root`` is a folder holding the eleven store tables.  Every job reads the
whole tables through :func:`~encore.sources.store.load_store` and passes the
parameters of the standard report: the home market, the reporting day and
the thresholds below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import activity, affinity, approx, catalogue, charges, customers, decline, hierarchy, products, quality, retention, revenue
from encore.session import shared_dir
from encore.sources.store import load_store, table_row_counts

# Parameters of the standard report.
HOME_MARKET = "USA"  # billing country of the home market
REPORT_DAY = "2026-01-01 00:00:00"  # the day the report is taken as of
INACTIVE_MONTHS = 3  # no purchase for this many months makes a customer inactive
CHURN_MONTHS = 6  # churn window in calendar months
NEW_CUSTOMER_DAYS = 180  # a first purchase this recent makes a customer new
LOW_SPEND = 50  # total spend below this marks a low spender
CAMPAIGN_START, CAMPAIGN_END = "2022-01-01 00:00:00", "2022-03-31 00:00:00"
PLACEHOLDER = "unknown"  # stands for a missing name, email or state


def load_store_tables(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts(load_store(spark, root))


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return products.top_tracks(load_store(spark, root))


def top_tracks_in_market(spark: SparkSession, root: str) -> DataFrame:
    return products.top_tracks(load_store(spark, root), country=HOME_MARKET)


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    return products.top_artists(load_store(spark, root))


def top_artists_in_market(spark: SparkSession, root: str) -> DataFrame:
    return products.top_artists(load_store(spark, root), country=HOME_MARKET, with_genre=True)


def genre_artist_share(spark: SparkSession, root: str) -> DataFrame:
    return products.genre_artist_share(load_store(spark, root), HOME_MARKET)


def genre_share(spark: SparkSession, root: str) -> DataFrame:
    return products.genre_share(load_store(spark, root), HOME_MARKET)


def genre_ranking(spark: SparkSession, root: str) -> DataFrame:
    return products.genre_ranking(load_store(spark, root), HOME_MARKET)


def genre_ranking_all_markets(spark: SparkSession, root: str) -> DataFrame:
    return products.genre_ranking_all_markets(load_store(spark, root))


def market_genre_comparison(spark: SparkSession, root: str) -> DataFrame:
    return products.market_genre_comparison(load_store(spark, root), HOME_MARKET)


def top_tracks_by_country(spark: SparkSession, root: str) -> DataFrame:
    return products.top_tracks_by_country(load_store(spark, root))


def album_promotion_picks(spark: SparkSession, root: str) -> DataFrame:
    return products.album_promotion(load_store(spark, root), HOME_MARKET, pick="lowest")


def album_promotion_best(spark: SparkSession, root: str) -> DataFrame:
    return products.album_promotion(load_store(spark, root), HOME_MARKET, pick="highest")


def monthly_genre_revenue(spark: SparkSession, root: str) -> DataFrame:
    return products.monthly_genre_revenue(load_store(spark, root))


def genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    return affinity.affinity(load_store(spark, root), "genre")


def genre_affinity_baskets(spark: SparkSession, root: str) -> DataFrame:
    return affinity.affinity(load_store(spark, root), "genre", count="baskets")


def artist_affinity(spark: SparkSession, root: str) -> DataFrame:
    return affinity.affinity(load_store(spark, root), "artist")


def album_affinity(spark: SparkSession, root: str) -> DataFrame:
    return affinity.affinity(load_store(spark, root), "album")


def track_affinity(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return affinity.track_affinity(load_store(spark, root))


def customer_locations(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_locations(load_store(spark, root))


def top_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_customers_by_country(load_store(spark, root))


def top_track_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_track_per_customer(load_store(spark, root))


def purchase_patterns(spark: SparkSession, root: str) -> DataFrame:
    return customers.purchase_patterns(load_store(spark, root))


def multi_genre_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.multi_genre_customers(load_store(spark, root))


def lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.lifetime_value(load_store(spark, root))


def support_rep_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.support_rep_value(load_store(spark, root))


def customer_top_genre(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_top_genre(load_store(spark, root))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_360(load_store(spark, root))


def revenue_by_location(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_location(load_store(spark, root))


def country_spend_profile(spark: SparkSession, root: str) -> DataFrame:
    return revenue.country_spend(load_store(spark, root), spend="per_line")


def country_spend_per_invoice(spark: SparkSession, root: str) -> DataFrame:
    return revenue.country_spend(load_store(spark, root), spend="per_invoice")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue(load_store(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return revenue.basket_size_distribution(load_store(spark, root))


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_active_customers(load_store(spark, root))


def acquisition_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return revenue.acquisition_cohort_retention(load_store(spark, root))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_reconciliation(load_store(spark, root))


def churn_rate(spark: SparkSession, root: str) -> DataFrame:
    return retention.churn_rate(load_store(spark, root), CHURN_MONTHS, method="net")


def churn_rate_lapsed(spark: SparkSession, root: str) -> DataFrame:
    return retention.churn_rate(load_store(spark, root), CHURN_MONTHS, method="lapsed")


def inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    return retention.inactive_customers(load_store(spark, root), INACTIVE_MONTHS, as_of=REPORT_DAY)


def tenure_cohort_behavior(spark: SparkSession, root: str) -> DataFrame:
    return retention.tenure_cohort_behavior(load_store(spark, root), NEW_CUSTOMER_DAYS, as_of=REPORT_DAY)


def regional_churn(spark: SparkSession, root: str) -> DataFrame:
    return retention.regional_churn(load_store(spark, root), CHURN_MONTHS)


def risk_segments(spark: SparkSession, root: str) -> DataFrame:
    return retention.risk_segments(load_store(spark, root), LOW_SPEND, CHURN_MONTHS, as_of=REPORT_DAY)


def campaign_impact(spark: SparkSession, root: str) -> DataFrame:
    return retention.campaign_impact(load_store(spark, root), CAMPAIGN_START, CAMPAIGN_END)


def customer_next_purchase_gap(spark: SparkSession, root: str) -> DataFrame:
    return retention.purchase_gap_distribution(load_store(spark, root))


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_value_profile(load_store(spark, root).store_customer)


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(load_store(spark, root).store_customer, ["email"])


def fill_missing_customer_fields(spark: SparkSession, root: str) -> DataFrame:
    fields = {c: PLACEHOLDER for c in ("first_name", "last_name", "email", "state")}
    return quality.fill_missing(load_store(spark, root).store_customer, fields)


def deduplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    return quality.deduplicate(load_store(spark, root).store_customer, ["email"], "customer_id")


def normalize_customer_text(spark: SparkSession, root: str) -> DataFrame:
    return quality.normalize_text(load_store(spark, root).store_customer, ["city", "state", "country"], "upper")


def duplicate_customer_candidates(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_customer_candidates(load_store(spark, root))


def employee_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return hierarchy.employee_hierarchy(load_store(spark, root))


def support_rep_team_revenue(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return hierarchy.support_rep_team_revenue(load_store(spark, root))


def approx_distinct_buyers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_country(load_store(spark, root))


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_active_customers(load_store(spark, root))


def approx_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_tracks(load_store(spark, root))


def approx_invoice_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_invoice_total_quantiles(load_store(spark, root))


def playlist_coverage(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.playlist_coverage(load_store(spark, root))


def media_type_revenue(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.media_type_revenue(load_store(spark, root))


def track_price_realization(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.track_price_realization(load_store(spark, root))


def repeat_purchase_by_first_genre(spark: SparkSession, root: str) -> DataFrame:
    return retention.repeat_purchase_by_first_genre(load_store(spark, root))


def lapsed_customer_traits(spark: SparkSession, root: str) -> DataFrame:
    return decline.lapsed_customer_traits(load_store(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return activity.customer_rfm_scores(load_store(spark, root))


def weekly_track_chart(spark: SparkSession, root: str) -> DataFrame:
    return charges.weekly_track_chart(load_store(spark, root))
