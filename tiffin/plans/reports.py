"""Report and audit jobs.

Each function reads the tables in ``folder``, cleans them in the same plan
(cleaning is a set of projections, so it adds no shuffle) and returns the
report as a DataFrame.  Nothing is collected: the caller decides whether to
show, write or collect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import (
    cancellations,
    cash_effect,
    churn_paths as paths,
    cleaning,
    cohorts,
    complaint_terms as complaints,
    courier_overlap,
    delay_causes as causes,
    delays,
    delivery_promise,
    demand,
    feedback,
    features,
    partners,
    people,
    punctuality,
    quality,
    reach,
    reconciliation,
    retention,
    revenue,
    scorecards,
    similar_restaurants as similarity,
    supply,
    survival,
)
from tiffin.plans.inputs import cleaned_tables, raw_tables, typed_tables
from tiffin.sources.schemas import TABLE_NAMES
from tiffin.sources.tables import profile_table


# --- audits and checks -------------------------------------------------------

def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    frames = typed_tables(spark, folder).by_name()
    return quality.union_all([profile_table(frames[n], n) for n in TABLE_NAMES])


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_constraints(typed_tables(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.primary_key_violations(typed_tables(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_violations(typed_tables(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_violations(typed_tables(spark, folder))


def churn_flag_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.churn_flag_domain_violations(typed_tables(spark, folder).behavior)


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.type_violations(raw_tables(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(typed_tables(spark, folder))


def delivery_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delivery_time_anomalies(typed_tables(spark, folder).orders)


def delivery_time_anomaly_count(spark: SparkSession, folder: str) -> DataFrame:
    orders = typed_tables(spark, folder).orders
    return quality.delivery_time_anomaly_count(orders, cleaning.clean_orders(orders))


def out_of_range_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.out_of_range(cleaned_tables(spark, folder).restaurants, "rating")


def distinct_customer_cities(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_values(cleaned_tables(spark, folder).customers, "city")


def dedupe_payments_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_payments(typed_tables(spark, folder).payments, keep_first=True)


# --- delays --------------------------------------------------------------------

def slowest_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return delays.slowest_restaurants(t.orders, t.restaurants)


def slowest_restaurants_by_id(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return delays.slowest_restaurants(t.orders, t.restaurants, by_id=True)


def partner_delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return delays.partner_delivery_times(t.orders, t.partners)


def city_delays(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return delays.city_delays(t.orders, t.customers)


def monthly_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    return delays.monthly_delay_trend(cleaned_tables(spark, folder).orders)


def vehicle_delay_share(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return delays.vehicle_delay_share(t.orders, t.customers, t.partners)


def delivery_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return delays.delivery_time_quantiles(t.orders, t.customers)


def compare_city_delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return delays.compare_city_delivery_times(t.orders, t.restaurants)


# --- cancellations ---------------------------------------------------------------

def restaurant_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return cancellations.restaurant_cancellations(t.orders, t.restaurants)


def city_cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return cancellations.city_cancellation_rates(t.orders, t.customers)


def city_delay_vs_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return cancellations.city_delay_vs_cancellation(t.orders, t.customers)


def cancellations_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.cancellations_by_weekday(cleaned_tables(spark, folder).orders)


def cancellations_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.cancellations_by_hour(cleaned_tables(spark, folder).orders)


def monthly_revenue_loss(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.monthly_revenue_loss(cleaned_tables(spark, folder).orders)


def payment_mode_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return cancellations.payment_mode_cancellation(t.payments, t.orders)


def cuisine_cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return cancellations.cuisine_cancellation_rates(t.orders, t.restaurants)


# --- revenue, cuisine and geography -------------------------------------------------

def restaurant_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return revenue.restaurant_revenue(t.orders, t.restaurants)


def city_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return revenue.city_revenue_share(t.orders, t.customers)


def payment_mode_summary(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.payment_mode_summary(cleaned_tables(spark, folder).payments)


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue_trend(cleaned_tables(spark, folder).orders)


def weekend_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.weekend_revenue(cleaned_tables(spark, folder).orders)


def top_restaurants_in_city(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return revenue.top_restaurants_in_city(t.orders, t.restaurants)


def cuisine_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.cuisine_ratings(cleaned_tables(spark, folder).restaurants)


def cuisine_category_order_value(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return revenue.cuisine_category_order_value(t.orders, t.restaurants)


def cuisine_order_value(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return revenue.cuisine_order_value(t.orders, t.restaurants)


# --- customers ---------------------------------------------------------------------

def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return retention.top_spenders(t.orders, t.customers)


def frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return retention.frequent_customers(t.orders, t.customers)


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return retention.inactive_customers(t.orders, t.customers)


def churn_signals(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return retention.churn_signals(t.orders, t.ratings, t.customers)


def churn_signals_latest(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return retention.churn_signals_latest(t.orders, t.ratings, t.customers)


def churn_by_last_rating(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    behaviour = features.customer_features(t.customers, t.orders)
    return retention.churn_by_last_rating(behaviour, t.orders, t.ratings)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return features.customer_segments(typed_tables(spark, folder).behavior)


def spend_by_churn(spark: SparkSession, folder: str) -> DataFrame:
    return features.spend_by_churn(typed_tables(spark, folder).behavior)


# --- couriers ----------------------------------------------------------------------

def fastest_partners(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return partners.fastest_partners(t.orders, t.partners)


def busiest_partners(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return partners.busiest_partners(t.orders, t.partners)


def partner_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return partners.partner_failure_rates(t.orders, t.partners)


def partner_rating_tiers(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return partners.partner_rating_tiers(t.orders, t.partners, t.ratings)


# --- feedback and time of day --------------------------------------------------------

def payment_mode_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return feedback.payment_mode_ratings(t.payments, t.ratings)


def keyword_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return feedback.keyword_complaints(cleaned_tables(spark, folder).ratings)


def fast_five_star_share(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return feedback.fast_five_star_share(t.orders, t.ratings)


def breakfast_hours(spark: SparkSession, folder: str) -> DataFrame:
    return feedback.breakfast_hours(cleaned_tables(spark, folder).orders)


def late_night_hours(spark: SparkSession, folder: str) -> DataFrame:
    return feedback.late_night_hours(cleaned_tables(spark, folder).orders)


# --- scorecards and approximate counts ---------------------------------------------------

def city_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return scorecards.city_scorecard(t.orders, t.customers)


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return scorecards.monthly_kpis(cleaned_tables(spark, folder).orders)


def partner_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return scorecards.partner_scorecard(t.partners, t.orders, t.ratings)


def restaurant_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return scorecards.restaurant_scorecard(t.restaurants, t.orders, t.ratings)


def approx_restaurant_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reach.approx_restaurant_reach(cleaned_tables(spark, folder).orders)


def approx_active_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reach.approx_active_customers_monthly(cleaned_tables(spark, folder).orders)


# --- planning and money ------------------------------------------------------

def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.customer_retention_cohorts(cleaned_tables(spark, folder).orders)


def repeat_within_30_days(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.repeat_customers(typed_tables(spark, folder).orders, days=30)


def courier_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return supply.courier_hourly_load(t.orders, t.partners)


def city_cuisine_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return supply.city_cuisine_mix(t.orders, t.customers, t.restaurants)


def restaurant_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return supply.restaurant_rating_gap(t.restaurants, t.orders, t.ratings)


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    t = typed_tables(spark, folder)
    return reconciliation.reconcile_payments(t.orders, t.payments)


# --- causes and patterns -----------------------------------------------------

def delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return causes.delay_causes(causes.delivery_cells(t.orders, t.customers, t.restaurants, t.partners))


def courier_orders_at_once(spark: SparkSession, folder: str) -> DataFrame:
    return courier_overlap.orders_at_once(cleaned_tables(spark, folder).orders)


def punctuality_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return punctuality.punctuality_shifts(cleaned_tables(spark, folder).orders)


def link_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return people.link_customer_ids(cleaned_tables(spark, folder).customers)


def customer_survival(spark: SparkSession, folder: str) -> DataFrame:
    return survival.customer_survival(cleaned_tables(spark, folder).orders)


def churn_paths(spark: SparkSession, folder: str) -> DataFrame:
    return paths.churn_paths(cleaned_tables(spark, folder).orders, typed_tables(spark, folder).ratings)


def complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    return complaints.complaint_terms(typed_tables(spark, folder).ratings)


def similar_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_restaurants(cleaned_tables(spark, folder).orders)


def cod_cancellation_effect(spark: SparkSession, folder: str) -> DataFrame:
    t = typed_tables(spark, folder)
    return cash_effect.cod_cancellation_effect(cleaned_tables(spark, folder).orders, t.restaurants, t.payments)


# --- models ----------------------------------------------------------------------------

def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    from tiffin.operators import churn_model

    t = cleaned_tables(spark, folder)
    return churn_model.churn_propensity(t.customers, t.orders, t.ratings)


def order_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = typed_tables(spark, folder)
    return demand.forecast_hourly_orders(t.orders, t.restaurants)


def delivery_time_model(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned_tables(spark, folder)
    return delivery_promise.predict_delivery_minutes(t.orders, t.partners)
