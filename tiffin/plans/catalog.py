"""Every job of the library by name, and the independent SQL that states the
result of those whose result SQL can state.

Used by the command line (``python -m tiffin``) and by the tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import (
    cancellations,
    cleaning,
    cohorts,
    complaint_terms,
    courier_overlap,
    current,
    delay_causes,
    delays,
    feedback,
    features,
    order_facts,
    partners,
    quality,
    reconciliation,
    retention,
    revenue,
    scorecards,
    similar_restaurants,
    supply,
    survival,
)
from tiffin.plans import reports, stages, streams
from tiffin.sources import tables
from tiffin.streaming import alerts, running

Job = Callable[[SparkSession, str], DataFrame]


STAGE_JOBS = (
    "load_typed_tables",
    "clean_orders",
    "clean_customers",
    "clean_restaurants",
    "clean_ratings",
    "dedupe_payments",
    "clean_delivery_data",
    "build_customer_behaviour",
    "build_order_facts",
    "service_recovery_credits",
    "run_all_reports",
)
STREAM_JOBS = (
    "stream_city_delays",
    "stream_cancellations_by_hour",
    "stream_monthly_revenue",
    "stream_dedupe_payments",
    "late_order_alerts",
)


def jobs() -> dict[str, Job]:
    """Jobs taking (spark, folder of raw tables)."""
    out: dict[str, Job] = {name: getattr(stages, name) for name in STAGE_JOBS}
    for name, fn in vars(reports).items():
        if callable(fn) and getattr(fn, "__module__", None) == reports.__name__ and not name.startswith("_"):
            out[name] = fn
    out.update({name: getattr(streams, name) for name in STREAM_JOBS})
    return out


def oracle_sql() -> dict[str, str]:
    """DuckDB SQL over the raw tables registered as views under their own names."""
    return {
        "load_typed_tables": tables.LOAD_TYPED_TABLES_SQL,
        "profile_tables": tables.PROFILE_TABLES_SQL,
        "audit_constraints": quality.AUDIT_CONSTRAINTS_SQL,
        "primary_key_violations": quality.PRIMARY_KEY_VIOLATIONS_SQL,
        "foreign_key_violations": quality.FOREIGN_KEY_VIOLATIONS_SQL,
        "not_null_violations": quality.NOT_NULL_VIOLATIONS_SQL,
        "churn_flag_domain_violations": quality.CHURN_FLAG_DOMAIN_VIOLATIONS_SQL,
        "type_violations": quality.TYPE_VIOLATIONS_SQL,
        "duplicate_keys": quality.DUPLICATE_KEYS_SQL,
        "delivery_time_anomalies": quality.DELIVERY_TIME_ANOMALIES_SQL,
        "delivery_time_anomaly_count": quality.DELIVERY_TIME_ANOMALY_COUNT_SQL,
        "out_of_range_ratings": quality.OUT_OF_RANGE_RATINGS_SQL,
        "distinct_customer_cities": quality.DISTINCT_CUSTOMER_CITIES_SQL,
        "clean_orders": cleaning.CLEAN_ORDERS_SQL,
        "clean_customers": cleaning.CLEAN_CUSTOMERS_SQL,
        "clean_restaurants": cleaning.CLEAN_RESTAURANTS_SQL,
        "clean_ratings": cleaning.CLEAN_RATINGS_SQL,
        "dedupe_payments": cleaning.DEDUPE_PAYMENTS_SQL,
        "dedupe_payments_keep_first": cleaning.DEDUPE_PAYMENTS_KEEP_FIRST_SQL,
        "clean_delivery_data": cleaning.CLEAN_DELIVERY_DATA_SQL,
        "build_customer_behaviour": features.BUILD_CUSTOMER_BEHAVIOUR_SQL,
        "customer_segments": features.CUSTOMER_SEGMENTS_SQL,
        "spend_by_churn": features.SPEND_BY_CHURN_SQL,
        "slowest_restaurants": delays.SLOWEST_RESTAURANTS_SQL,
        "slowest_restaurants_by_id": delays.SLOWEST_RESTAURANTS_BY_ID_SQL,
        "partner_delivery_times": delays.PARTNER_DELIVERY_TIMES_SQL,
        "city_delays": delays.CITY_DELAYS_SQL,
        "monthly_delay_trend": delays.MONTHLY_DELAY_TREND_SQL,
        "vehicle_delay_share": delays.VEHICLE_DELAY_SHARE_SQL,
        "delivery_time_quantiles": delays.DELIVERY_TIME_QUANTILES_SQL,
        "compare_city_delivery_times": delays.COMPARE_CITY_DELIVERY_TIMES_SQL,
        "restaurant_cancellations": cancellations.RESTAURANT_CANCELLATIONS_SQL,
        "city_cancellation_rates": cancellations.CITY_CANCELLATION_RATES_SQL,
        "city_delay_vs_cancellation": cancellations.CITY_DELAY_VS_CANCELLATION_SQL,
        "cancellations_by_weekday": cancellations.CANCELLATIONS_BY_WEEKDAY_SQL,
        "cancellations_by_hour": cancellations.CANCELLATIONS_BY_HOUR_SQL,
        "monthly_revenue_loss": cancellations.MONTHLY_REVENUE_LOSS_SQL,
        "payment_mode_cancellation": cancellations.PAYMENT_MODE_CANCELLATION_SQL,
        "cuisine_cancellation_rates": cancellations.CUISINE_CANCELLATION_RATES_SQL,
        "restaurant_revenue": revenue.RESTAURANT_REVENUE_SQL,
        "city_revenue_share": revenue.CITY_REVENUE_SHARE_SQL,
        "payment_mode_summary": revenue.PAYMENT_MODE_SUMMARY_SQL,
        "monthly_revenue_trend": revenue.MONTHLY_REVENUE_TREND_SQL,
        "weekend_revenue": revenue.WEEKEND_REVENUE_SQL,
        "top_restaurants_in_city": revenue.TOP_RESTAURANTS_IN_CITY_SQL,
        "cuisine_ratings": revenue.CUISINE_RATINGS_SQL,
        "cuisine_category_order_value": revenue.CUISINE_CATEGORY_ORDER_VALUE_SQL,
        "cuisine_order_value": revenue.CUISINE_ORDER_VALUE_SQL,
        "top_spenders": retention.TOP_SPENDERS_SQL,
        "frequent_customers": retention.FREQUENT_CUSTOMERS_SQL,
        "inactive_customers": retention.INACTIVE_CUSTOMERS_SQL,
        "churn_signals": retention.CHURN_SIGNALS_SQL,
        "churn_signals_latest": retention.CHURN_SIGNALS_LATEST_SQL,
        "churn_by_last_rating": retention.CHURN_BY_LAST_RATING_SQL,
        "fastest_partners": partners.FASTEST_PARTNERS_SQL,
        "busiest_partners": partners.BUSIEST_PARTNERS_SQL,
        "partner_failure_rates": partners.PARTNER_FAILURE_RATES_SQL,
        "partner_rating_tiers": partners.PARTNER_RATING_TIERS_SQL,
        "payment_mode_ratings": feedback.PAYMENT_MODE_RATINGS_SQL,
        "keyword_complaints": feedback.KEYWORD_COMPLAINTS_SQL,
        "fast_five_star_share": feedback.FAST_FIVE_STAR_SHARE_SQL,
        "breakfast_hours": feedback.BREAKFAST_HOURS_SQL,
        "late_night_hours": feedback.LATE_NIGHT_HOURS_SQL,
        "city_scorecard": scorecards.CITY_SCORECARD_SQL,
        "monthly_kpis": scorecards.MONTHLY_KPIS_SQL,
        "partner_scorecard": scorecards.PARTNER_SCORECARD_SQL,
        "restaurant_scorecard": scorecards.RESTAURANT_SCORECARD_SQL,
        "customer_retention_cohorts": cohorts.CUSTOMER_RETENTION_COHORTS_SQL,
        "repeat_within_30_days": cohorts.REPEAT_WITHIN_30_DAYS_SQL,
        "courier_hourly_load": supply.COURIER_HOURLY_LOAD_SQL,
        "city_cuisine_mix": supply.CITY_CUISINE_MIX_SQL,
        "restaurant_rating_gap": supply.RESTAURANT_RATING_GAP_SQL,
        "reconcile_payments": reconciliation.RECONCILE_PAYMENTS_SQL,
        "service_recovery_credits": reconciliation.SERVICE_RECOVERY_CREDITS_SQL,
        "build_order_facts": order_facts.BUILD_ORDER_FACTS_SQL,
        "delay_causes": delay_causes.DELAY_CAUSES_SQL,
        "courier_orders_at_once": courier_overlap.COURIER_ORDERS_AT_ONCE_SQL,
        "customer_survival": survival.CUSTOMER_SURVIVAL_SQL,
        "complaint_terms": complaint_terms.COMPLAINT_TERMS_SQL,
        "similar_restaurants": similar_restaurants.SIMILAR_RESTAURANTS_SQL,
        "late_order_alerts": alerts.LATE_ORDER_ALERTS_SQL,
        "stream_city_delays": delays.CITY_DELAYS_SQL,
        "stream_cancellations_by_hour": running.STREAM_CANCELLATIONS_BY_HOUR_SQL,
        "stream_monthly_revenue": running.STREAM_MONTHLY_REVENUE_SQL,
        "stream_dedupe_payments": cleaning.DEDUPE_PAYMENTS_KEEP_FIRST_SQL,
        "upsert_current_orders": current.UPSERT_CURRENT_ORDERS_SQL,
        "refresh_customer_behaviour": features.BUILD_CUSTOMER_BEHAVIOUR_SQL,
    }
