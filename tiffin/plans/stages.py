"""Jobs that store tables: loading typed tables, cleaning, the customer
feature table and the end-to-end run of every report.

Stored tables go under ``scoped_store(spark, folder)``: a folder inside the
shared store (``spark.tiffin.store``, else the SQL warehouse) named after the
input folder, so two inputs never overwrite each other's output.  Every
write replaces earlier output; the row counts each job reports are gathered
by aggregate jobs that read only the columns the counts need.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tiffin.operators import (
    cancellations,
    cash_effect,
    churn_model,
    churn_paths,
    cleaning,
    cohorts,
    complaint_terms,
    courier_overlap,
    delay_causes,
    delays,
    delivery_promise,
    demand,
    features,
    feedback,
    order_facts,
    partners,
    people,
    punctuality,
    quality,
    reach,
    reconciliation,
    retention,
    revenue,
    scorecards,
    similar_restaurants,
    supply,
    survival,
)
from tiffin.operators.cleaning import CLEANING_STEPS, tracked_cleaning
from tiffin.plans.inputs import cleaned_tables, typed_tables
from tiffin.sources.schemas import TABLE_NAMES, TYPED_SCHEMAS
from tiffin.sources.tables import (
    Tables,
    conform_types,
    failed_conversions,
    input_state,
    read_csv,
    read_table,
    save_table,
    scoped_store,
    typed_from_text,
)

# Session setting: how many report writes run_all_reports submits at once.
CONCURRENT_JOBS_CONF = "spark.tiffin.concurrentJobs"

CLEANED = ("delivery_orders", "customers", "restaurants", "ratings", "payments")


class CompletedOutputs:
    """Which stored outputs of one input's store were completely written.

    Outputs are written in groups (typed tables, cleaned tables, audit,
    features, reports).  Each group has one small record table under
    ``<store>/completed/<group>`` listing its outputs and whether each is
    complete.  Before a group replaces outputs recorded as complete, they are
    recorded as incomplete; once every write has committed, as complete.  What
    a stop in between leaves isn't complete, so the next run writes it again.
    The record folder is created (empty) on first use, so a lookup never reads
    a missing path.

    A record counts only for the input it was made from: once any input file
    changes, everything derived from the older files is written again.
    """

    SCHEMA = StructType(
        [
            StructField("path", StringType()),
            StructField("complete", BooleanType()),
            StructField("group_name", StringType()),
            StructField("source", StringType()),
        ]
    )

    def __init__(self, spark: SparkSession, store: str, source: str):
        self.spark = spark
        self.source = source
        self.folder = f"{store}/completed"
        spark.createDataFrame([], self.SCHEMA).write.mode("ignore").parquet(f"{self.folder}/start")

    def _records(self, group: str | None = None) -> list:
        """Records of complete outputs, those made from an earlier input included."""
        rows = self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/*").where("complete")
        if group:
            rows = rows.where(F.col("group_name") == group)
        return rows.select("path", "source").collect()

    def complete(self, group: str | None = None) -> set[str]:
        return {r.path for r in self._records(group) if r.source == self.source}

    def _record(self, group: str, status: dict[str, bool]) -> None:
        # Literals make a plan of one small task; rows passed from Python take twice as long to write.
        rows = [
            F.struct(F.lit(path), F.lit(complete), F.lit(group), F.lit(self.source)) for path, complete in sorted(status.items())
        ]
        table = self.spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)).alias(*self.SCHEMA.names))
        table.write.mode("overwrite").parquet(f"{self.folder}/{group}")

    def write_group(self, group: str, writes: dict[str, object], force: bool = False) -> list:
        """Run ``writes`` (path -> function writing it) for the paths not yet
        complete, or for all of them with ``force``.

        Returns the functions' results for the paths written, in order.
        """
        records = self._records(group)
        done = {r.path for r in records if r.source == self.source}
        pending = [p for p in writes if force or p not in done]
        if not pending:
            return []
        status = dict.fromkeys(done, True) | dict.fromkeys(pending, False)
        if not {r.path for r in records}.isdisjoint(pending):
            self._record(group, status)
        results = _concurrently(self.spark, [writes[p] for p in pending])
        self._record(group, dict.fromkeys(status, True))
        return results


def completed_outputs(spark: SparkSession, folder: str) -> CompletedOutputs:
    return CompletedOutputs(spark, scoped_store(spark, folder), input_state(spark, folder))


def typed_path(spark: SparkSession, folder: str, name: str) -> str:
    return f"{scoped_store(spark, folder)}/typed/{name}"


def clean_path(spark: SparkSession, folder: str, name: str) -> str:
    return f"{scoped_store(spark, folder)}/clean/{name}"


def _concurrently(spark: SparkSession, tasks: list) -> list:
    """Run the job-submitting functions ``tasks`` a few at a time and return their results in order.

    The jobs are independent writes; submitting several at once lets small
    ones share the executors instead of running one after another.
    """
    workers = max(1, int(spark.conf.get(CONCURRENT_JOBS_CONF, "4")))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _write_observed(df: DataFrame, path: str, *metrics: Column, drop: tuple[str, ...] = ()) -> dict[str, int]:
    """Write ``df`` (less the ``drop`` columns) to ``path`` and return ``metrics``
    gathered by the same pass.

    The metrics are observed directly beneath the write, in the stage that
    writes, so every row is counted exactly once even when tasks are retried.
    """
    obs = Observation()
    df.observe(obs, *metrics).drop(*drop).write.mode("overwrite").parquet(path)
    return {k: int(v or 0) for k, v in obs.get.items()}


def load_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read the seven raw tables with declared schemas, conform types and store them.

    Returns one row per table: rows read (equal to rows written) and non-null
    raw values that became null in conversion.  Each table is read once: the
    counts are observed on the raw rows while the typed rows are written.
    """

    def load(name: str) -> tuple[str, int, int]:
        obs = Observation()
        observed = read_table(spark, folder, name).observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(failed_conversions(name)), F.lit(0)).alias("failed_values"),
        )
        conform_types(observed, name).write.mode("overwrite").parquet(typed_path(spark, folder, name))
        m = obs.get
        return name, int(m["rows"]), int(m["failed_values"])

    writes = {typed_path(spark, folder, n): (lambda n=n: load(n)) for n in TABLE_NAMES}
    rows = completed_outputs(spark, folder).write_group("typed", writes, force=True)
    schema = StructType(
        [StructField("table_name", StringType()), StructField("rows", LongType()), StructField("failed_values", LongType())]
    )
    return spark.createDataFrame(rows, schema)


def loaded_path(spark: SparkSession, folder: str, name: str) -> str:
    return f"{scoped_store(spark, folder)}/loaded/{name}"


def load_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven tables from the CSV files in ``folder``, store them typed, and return control totals.

    One row per column: the table's rows, and the column's nulls, empty texts,
    values lost in conversion, and characters of text.  They are observed while
    the table is written, so each file is read once.
    """

    def load(name: str) -> list[tuple]:
        text = read_csv(spark, folder, name)
        typed = typed_from_text(name)
        lost = [f"_lost_{i}" for i in range(len(typed))]
        df = text.select(
            *typed,
            *[(F.col(c).isNotNull() & t.isNull()).alias(flag) for c, t, flag in zip(text.columns, typed, lost)],
        )
        metrics = [F.count(F.lit(1)).alias("rows")]
        for i, f in enumerate(TYPED_SCHEMAS[name].fields):
            is_text = isinstance(f.dataType, StringType)
            metrics += [
                F.count_if(F.col(f.name).isNull()).alias(f"null_{i}"),
                F.count_if(F.col(f.name) == "" if is_text else F.lit(False)).alias(f"empty_{i}"),
                F.count_if(F.col(lost[i])).alias(f"lost_{i}"),
                F.sum(F.length(f.name) if is_text else F.lit(0)).alias(f"characters_{i}"),
            ]
        m = _write_observed(df, loaded_path(spark, folder, name), *metrics, drop=tuple(lost))
        return [
            (name, c.lower(), m["rows"], m[f"null_{i}"], m[f"empty_{i}"], m[f"lost_{i}"], m[f"characters_{i}"])
            for i, c in enumerate(text.columns)
        ]

    loaded = _concurrently(spark, [lambda n=n: load(n) for n in TABLE_NAMES])
    return spark.createDataFrame(
        [row for rows in loaded for row in rows],
        "table_name string, column_name string, rows long, null_values long, empty_values long, "
        "failed_values long, text_characters long",
    )


def stored_typed_tables(spark: SparkSession, folder: str) -> Tables:
    """Typed tables from the store, loading them first if a table is missing."""
    done = completed_outputs(spark, folder).complete()
    if not all(typed_path(spark, folder, n) in done for n in TABLE_NAMES):
        load_typed_tables(spark, folder)
    return Tables.from_names(
        {n: spark.read.schema(TYPED_SCHEMAS[n]).parquet(typed_path(spark, folder, n)) for n in TABLE_NAMES}
    )


def _save_clean(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    path = clean_path(spark, folder, name)
    write = {path: lambda: df.write.mode("overwrite").parquet(path)}
    completed_outputs(spark, folder).write_group("clean", write, force=True)
    return spark.read.schema(df.schema).parquet(path)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the cleaned orders table."""
    return _save_clean(spark, folder, "delivery_orders", cleaning.clean_orders(typed_tables(spark, folder).orders))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _save_clean(spark, folder, "customers", cleaning.clean_customers(typed_tables(spark, folder).customers))


def clean_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return _save_clean(spark, folder, "restaurants", cleaning.clean_restaurants(typed_tables(spark, folder).restaurants))


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _save_clean(spark, folder, "ratings", cleaning.clean_ratings(typed_tables(spark, folder).ratings))


def dedupe_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _save_clean(spark, folder, "payments", cleaning.dedupe_payments(typed_tables(spark, folder).payments))


def run_cleaning(
    spark: SparkSession, typed: Tables, out: dict[str, str], records: CompletedOutputs
) -> tuple[DataFrame, dict[str, int]]:
    """Clean ``typed`` tables into the paths ``out[name]``, counting what each rule changed.

    Each table is read once: the rows each rule changes, and the backwards
    orders before and after cleaning, are observed while the cleaned table is
    written.  Payments lose rows instead, so their input rows are counted by a
    count-only scan.  Returns the per-rule counts and the anomaly counts.
    """
    before = Observation()
    source = Tables.from_names(
        {**typed.by_name(), "delivery_orders": typed.orders.observe(before, F.count_if(quality.is_backwards()).alias("n"))}
    )
    tracked = tracked_cleaning(source).by_name()

    def write(name: str) -> tuple[tuple[str, ...], dict[str, int]]:
        df = tracked[name]
        flags = tuple(c for c in df.columns if c.startswith("_changed_"))
        metrics = [F.count_if(F.col(c)).alias(c) for c in flags] + [F.count(F.lit(1)).alias("_rows")]
        if name == "delivery_orders":
            metrics.append(F.count_if(quality.is_backwards()).alias("_backwards"))
        return flags, _write_observed(df, out[name], *metrics, drop=flags)

    writes = {out[n]: (lambda n=n: write(n)) for n in CLEANED}
    written = dict(zip(CLEANED, records.write_group("clean", writes, force=True)))
    steps = {int(c.rsplit("_", 1)[1]): got[c] for flags, got in written.values() for c in flags}
    steps[8] = typed.payments.count() - written["payments"][1]["_rows"]
    anomalies = {"before": int(before.get["n"] or 0), "after": written["delivery_orders"][1]["_backwards"]}
    rows = [(step, rule, table, steps[step]) for step, rule, table in CLEANING_STEPS]
    schema = StructType(
        [
            StructField("step", IntegerType()),
            StructField("rule_name", StringType()),
            StructField("table_name", StringType()),
            StructField("rows_changed", LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema), anomalies


def anomalies_path(spark: SparkSession, folder: str) -> str:
    return f"{scoped_store(spark, folder)}/clean_anomalies"


def clean_delivery_data(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw tables in rule order, store the five cleaned tables and
    report how many rows each rule changed (rows deleted for payments).

    The number of orders delivered before they were placed, before and after
    cleaning, is stored at ``anomalies_path``.
    """
    out = {n: clean_path(spark, folder, n) for n in CLEANED}
    report, anomalies = run_cleaning(spark, typed_tables(spark, folder), out, completed_outputs(spark, folder))
    spark.createDataFrame(sorted(anomalies.items()), "stage string, anomalies long").coalesce(1).write.mode(
        "overwrite"
    ).parquet(anomalies_path(spark, folder))
    return report


def stored_clean_tables(spark: SparkSession, folder: str) -> Tables:
    """Cleaned tables from the store, cleaning first if any is missing."""
    done = completed_outputs(spark, folder).complete()
    if not all(clean_path(spark, folder, n) in done for n in CLEANED):
        clean_delivery_data(spark, folder)
    typed = stored_typed_tables(spark, folder).by_name()
    frames = {n: spark.read.schema(TYPED_SCHEMAS[n]).parquet(clean_path(spark, folder, n)) for n in CLEANED}
    frames.update({n: typed[n] for n in TABLE_NAMES if n not in frames})
    return Tables.from_names(frames)


def behaviour_path(spark: SparkSession, folder: str) -> str:
    return f"{scoped_store(spark, folder)}/customer_behaviour"


def build_customer_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Build the per-customer feature table from cleaned tables and store it as ``customer_behaviour``."""
    t = typed_tables(spark, folder)
    df = features.customer_features(cleaning.clean_customers(t.customers), cleaning.clean_orders(t.orders))
    path = behaviour_path(spark, folder)
    write = {path: lambda: df.write.mode("overwrite").parquet(path)}
    completed_outputs(spark, folder).write_group("features", write, force=True)
    return spark.read.schema(df.schema).parquet(path)


def build_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide order table from cleaned tables and store it as ``order_facts``."""
    t = cleaned_tables(spark, folder)
    df = order_facts.order_facts(t.orders, t.customers, t.restaurants, t.partners, t.ratings)
    return save_table(df, f"{scoped_store(spark, folder)}/order_facts")


def service_recovery_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Add newly earned credits to the stored ones and return them all.

    A delivery already credited is left as it stands, so a rerun, also one after
    a stop, credits nothing twice.
    """
    t = cleaned_tables(spark, folder)
    earned = reconciliation.creditable_deliveries(t.orders, t.ratings)
    path = f"{scoped_store(spark, folder)}/service_recovery_credits"
    earned.limit(0).write.mode("append").parquet(path)
    credited = spark.read.schema(earned.schema).parquet(path).select("order_id", "customer_id")
    earned.join(credited, ["order_id", "customer_id"], "left_anti").write.mode("append").parquet(path)
    return spark.read.schema(earned.schema).parquet(path)


def _reports_over(typed: Tables, t: Tables, behaviour: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Functions that build every report over typed and cleaned tables and the feature table ``behaviour``."""
    o, c, r, p, pay, rat, b = t.orders, t.customers, t.restaurants, t.partners, t.payments, t.ratings, t.behavior
    return {
        "slowest_restaurants": lambda: delays.slowest_restaurants(o, r),
        "slowest_restaurants_by_id": lambda: delays.slowest_restaurants(o, r, by_id=True),
        "partner_delivery_times": lambda: delays.partner_delivery_times(o, p),
        "city_delays": lambda: delays.city_delays(o, c),
        "monthly_delay_trend": lambda: delays.monthly_delay_trend(o),
        "vehicle_delay_share": lambda: delays.vehicle_delay_share(o, c, p),
        "delivery_time_quantiles": lambda: delays.delivery_time_quantiles(o, c),
        "compare_city_delivery_times": lambda: delays.compare_city_delivery_times(o, r),
        "restaurant_cancellations": lambda: cancellations.restaurant_cancellations(o, r),
        "city_cancellation_rates": lambda: cancellations.city_cancellation_rates(o, c),
        "city_delay_vs_cancellation": lambda: cancellations.city_delay_vs_cancellation(o, c),
        "cancellations_by_weekday": lambda: cancellations.cancellations_by_weekday(o),
        "cancellations_by_hour": lambda: cancellations.cancellations_by_hour(o),
        "monthly_revenue_loss": lambda: cancellations.monthly_revenue_loss(o),
        "payment_mode_cancellation": lambda: cancellations.payment_mode_cancellation(pay, o),
        "cuisine_cancellation_rates": lambda: cancellations.cuisine_cancellation_rates(o, r),
        "restaurant_revenue": lambda: revenue.restaurant_revenue(o, r),
        "city_revenue_share": lambda: revenue.city_revenue_share(o, c),
        "payment_mode_summary": lambda: revenue.payment_mode_summary(pay),
        "monthly_revenue_trend": lambda: revenue.monthly_revenue_trend(o),
        "weekend_revenue": lambda: revenue.weekend_revenue(o),
        "top_restaurants_in_city": lambda: revenue.top_restaurants_in_city(o, r),
        "cuisine_ratings": lambda: revenue.cuisine_ratings(r),
        "cuisine_category_order_value": lambda: revenue.cuisine_category_order_value(o, r),
        "cuisine_order_value": lambda: revenue.cuisine_order_value(o, r),
        "top_spenders": lambda: retention.top_spenders(o, c),
        "frequent_customers": lambda: retention.frequent_customers(o, c),
        "inactive_customers": lambda: retention.inactive_customers(o, c),
        "churn_signals": lambda: retention.churn_signals(o, rat, c),
        "churn_signals_latest": lambda: retention.churn_signals_latest(o, rat, c),
        "churn_by_last_rating": lambda: retention.churn_by_last_rating(behaviour, o, rat),
        "customer_segments": lambda: features.customer_segments(b),
        "spend_by_churn": lambda: features.spend_by_churn(b),
        "fastest_partners": lambda: partners.fastest_partners(o, p),
        "busiest_partners": lambda: partners.busiest_partners(o, p),
        "partner_failure_rates": lambda: partners.partner_failure_rates(o, p),
        "partner_rating_tiers": lambda: partners.partner_rating_tiers(o, p, rat),
        "payment_mode_ratings": lambda: feedback.payment_mode_ratings(pay, rat),
        "keyword_complaints": lambda: feedback.keyword_complaints(rat),
        "fast_five_star_share": lambda: feedback.fast_five_star_share(o, rat),
        "breakfast_hours": lambda: feedback.breakfast_hours(o),
        "late_night_hours": lambda: feedback.late_night_hours(o),
        "city_scorecard": lambda: scorecards.city_scorecard(o, c),
        "monthly_kpis": lambda: scorecards.monthly_kpis(o),
        "partner_scorecard": lambda: scorecards.partner_scorecard(p, o, rat),
        "restaurant_scorecard": lambda: scorecards.restaurant_scorecard(r, o, rat),
        "approx_restaurant_reach": lambda: reach.approx_restaurant_reach(o),
        "approx_active_customers_monthly": lambda: reach.approx_active_customers_monthly(o),
        "out_of_range_ratings": lambda: quality.out_of_range(r, "rating"),
        "distinct_customer_cities": lambda: quality.distinct_values(c, "city"),
        "customer_retention_cohorts": lambda: cohorts.customer_retention_cohorts(o),
        "repeat_within_30_days": lambda: cohorts.repeat_customers(typed.orders, days=30),
        "courier_hourly_load": lambda: supply.courier_hourly_load(o, p),
        "city_cuisine_mix": lambda: supply.city_cuisine_mix(o, c, r),
        "restaurant_rating_gap": lambda: supply.restaurant_rating_gap(r, o, rat),
        "reconcile_payments": lambda: reconciliation.reconcile_payments(typed.orders, typed.payments),
        "delivery_time_model": lambda: delivery_promise.predict_delivery_minutes(o, p),
        "order_demand_forecast": lambda: demand.forecast_hourly_orders(typed.orders, typed.restaurants),
        "churn_propensity_model": lambda: churn_model.churn_propensity(c, o, rat),
        "delay_causes": lambda: delay_causes.delay_causes(delay_causes.delivery_cells(o, c, r, p)),
        "courier_orders_at_once": lambda: courier_overlap.orders_at_once(o),
        "punctuality_shifts": lambda: punctuality.punctuality_shifts(o),
        "link_customer_ids": lambda: people.link_customer_ids(c),
        "customer_survival": lambda: survival.customer_survival(o),
        "churn_paths": lambda: churn_paths.churn_paths(o, typed.ratings),
        "complaint_terms": lambda: complaint_terms.complaint_terms(typed.ratings),
        "similar_restaurants": lambda: similar_restaurants.similar_restaurants(o),
        "cod_cancellation_effect": lambda: cash_effect.cod_cancellation_effect(o, typed.restaurants, typed.payments),
    }


def run_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load, audit, clean, build customer features and store every report.

    Each stage stores its tables; a rerun after a stop reuses every table that
    was completely written (see ``CompletedOutputs``) and computes only what
    is missing.  Returns one row per stored output: its stage, name
    and row count.
    """
    root = scoped_store(spark, folder)
    records = completed_outputs(spark, folder)
    typed = stored_typed_tables(spark, folder)
    outputs: list[tuple[str, str, str]] = []
    audit = f"{root}/audit/audit_constraints"
    records.write_group("audit", {audit: lambda: quality.audit_constraints(typed).write.mode("overwrite").parquet(audit)})
    outputs.append(("audit", "audit_constraints", audit))
    clean = stored_clean_tables(spark, folder)
    bpath = behaviour_path(spark, folder)
    records.write_group(
        "features",
        {bpath: lambda: features.customer_features(clean.customers, clean.orders).write.mode("overwrite").parquet(bpath)},
    )
    behaviour = spark.read.parquet(bpath)
    outputs.append(("features", "customer_behaviour", bpath))
    writes = {}
    for name, build in _reports_over(typed, clean, behaviour).items():
        path = f"{root}/reports/{name}"
        writes[path] = lambda b=build, p=path: b().write.mode("overwrite").parquet(p)
        outputs.append(("report", name, path))
    records.write_group("reports", writes)
    for n in TABLE_NAMES:
        outputs.append(("typed", n, typed_path(spark, folder, n)))
    for n in CLEANED:
        outputs.append(("clean", n, clean_path(spark, folder, n)))
    counted = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("output"), "rows", F.lit(path).alias("path")
        )
        for stage, name, path in outputs
    ]
    return quality.union_all(counted)
