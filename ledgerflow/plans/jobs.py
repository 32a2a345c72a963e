"""Runnable jobs: each takes a session and a data folder and returns its result DataFrame.

The data folder holds the project's Parquet tables (see :mod:`ledgerflow.plans.inputs`).
Report jobs build the fact from the raw feed and run on the feed's own clock: ``as_of`` is
its latest valid business date and ``now`` (also the run time) its latest event time.
Reports and summaries that read no customer-day column, risk flag or lineage take the
row-level fact, planned lazily in one pass; headline figures that count flagged rows add the
customer-day count by a join; the others take the staged, enriched fact.
Jobs that publish tables write them below the session's checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import parse_date
from ledgerflow.operators import cleaning, enrichment, summaries
from ledgerflow.plans import metrics, reports
from ledgerflow.plans.etl import day_key
from ledgerflow.plans.inputs import feed_clock, load_fact, load_risk_fact, load_row_fact, read_feed
from ledgerflow.session import new_run_dir
from ledgerflow.sources.files import rebalanced, write_parquet

# The customer who holds the largest share of the feed; a support lookup on it is the
# heaviest single-customer query.
LOOKUP_CUSTOMER = "CUST00000001"


def _row_fact_and_clock(spark: SparkSession, data_dir: str, columns: list[str]):
    """The row-level fact over ``columns`` (see :func:`load_row_fact`) and the feed's clock, for
    reports that read neither customer-day columns nor the risk flag."""
    return load_row_fact(spark, data_dir, columns), feed_clock(read_feed(spark, data_dir))


# Cleaning


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_feed(spark, data_dir))


def dedupe_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_transactions(read_feed(spark, data_dir))


def require_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.require_fields(read_feed(spark, data_dir))


def parse_temporal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_temporal(read_feed(spark, data_dir))


def amount_range_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_valid_amounts(read_feed(spark, data_dir))


def fill_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_defaults(read_feed(spark, data_dir))


def cleaning_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_stats(read_feed(spark, data_dir))


def rejected_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected rows to a quarantine table and return it."""
    path = f"{new_run_dir(spark, 'quarantine')}/rejected_rows"
    write_parquet(cleaning.rejected_rows(read_feed(spark, data_dir)), path, partition_by="reason")
    return spark.read.parquet(path).select(*cleaning_reject_columns())


def cleaning_reject_columns() -> list[str]:
    from ledgerflow.schemas import FEED_COLUMNS

    return FEED_COLUMNS + ["reason"]


# Enrichment


def enrich_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_fact(spark, data_dir)[0]


def calendar_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_row_fact(spark, data_dir, ["transaction_timestamp"]).select(
        "transaction_id", "year", "month", "day", "day_of_week", "hour"
    )


def amount_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_row_fact(spark, data_dir, []).select("transaction_id", "amount_category")


def time_of_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_row_fact(spark, data_dir, ["transaction_timestamp"]).select("transaction_id", "time_of_day")


def daily_transaction_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_risk_fact(spark, data_dir, []).select(
        "transaction_id", "customer_id", "transaction_date", "daily_transaction_count"
    )


def daily_running_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.add_daily_activity(cleaning.clean_transactions(read_feed(spark, data_dir, ["transaction_timestamp"]))).select(
        "transaction_id", "customer_id", "transaction_date", "daily_cumulative_amount"
    )


def high_risk_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_risk_fact(spark, data_dir, []).select("transaction_id", "is_high_risk")


# Summaries


def customer_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer summary partitioned by year and month and return it."""
    fact = load_row_fact(spark, data_dir, ["merchant_id", "is_fraudulent", "status"])
    path = f"{new_run_dir(spark, 'summaries')}/customer_daily_summary"
    out = summaries.customer_daily_summary(fact)
    write_parquet(rebalanced(out, ("year", "month")), path, partition_by=["year", "month"])
    return spark.read.parquet(path).select(*out.columns)


def merchant_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merchant summary partitioned by business date and return it."""
    fact = load_row_fact(spark, data_dir, ["merchant_id", "merchant_name", "merchant_category"])
    path = f"{new_run_dir(spark, 'summaries')}/merchant_daily_summary"
    out = summaries.merchant_daily_summary(fact)
    write_parquet(rebalanced(out, ("transaction_date",)), path, partition_by="transaction_date")
    return spark.read.parquet(path).select(*out.columns)


# Reports


def daily_volume_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, clock = _row_fact_and_clock(spark, data_dir, [])
    return reports.daily_volume_trend(fact, clock.as_of)


def hourly_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, clock = _row_fact_and_clock(spark, data_dir, ["transaction_timestamp"])
    return reports.hourly_pattern(fact, clock.as_of)


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(load_row_fact(spark, data_dir, ["status", "merchant_id"]))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_segments(load_row_fact(spark, data_dir, ["status"]))


def top_merchants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_merchants(load_row_fact(spark, data_dir, ["status", "merchant_id", "merchant_name", "merchant_category"]))


def category_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_performance(load_row_fact(spark, data_dir, ["status", "merchant_id", "merchant_category"]))


def fraud_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_by_type(load_row_fact(spark, data_dir, ["transaction_type", "is_fraudulent"]))


def high_risk_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, clock = load_risk_fact(spark, data_dir, ["transaction_timestamp", "transaction_type", "merchant_name"]), feed_clock(read_feed(spark, data_dir))
    return reports.high_risk_review(fact, clock.as_of)


def channel_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, clock = _row_fact_and_clock(spark, data_dir, ["status", "channel"])
    return reports.channel_performance(fact, clock.as_of)


def weekend_vs_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, clock = _row_fact_and_clock(spark, data_dir, [])
    return reports.weekend_vs_weekday(fact, clock.as_of)


def time_of_day_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, clock = _row_fact_and_clock(spark, data_dir, ["transaction_timestamp", "processing_time_ms"])
    return reports.time_of_day_profile(fact, clock.as_of)


def card_type_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, clock = _row_fact_and_clock(spark, data_dir, ["card_type"])
    return reports.card_type_share(fact, clock.as_of)


def country_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_volume(load_row_fact(spark, data_dir, ["country"]))


def monthly_active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_active_customers(load_row_fact(spark, data_dir, ["status"]))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention(load_row_fact(spark, data_dir, ["status"]))


def processing_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.processing_latency(load_row_fact(spark, data_dir, ["transaction_type", "processing_time_ms"]))


def last_hour_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, clock = _row_fact_and_clock(spark, data_dir, ["transaction_timestamp", "status", "is_fraudulent"])
    return reports.last_hour_activity(fact, clock.now)


def latest_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_transactions(load_row_fact(spark, data_dir, ["transaction_timestamp", "transaction_type", "status", "merchant_name"]))


def top_customers_from_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, clock = _row_fact_and_clock(spark, data_dir, ["merchant_id", "is_fraudulent", "status"])
    return reports.top_customers_from_summary(summaries.customer_daily_summary(fact), clock.as_of)


def recent_high_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, clock = load_risk_fact(spark, data_dir, ["merchant_name"]), feed_clock(read_feed(spark, data_dir))
    return reports.recent_high_risk(fact, clock.as_of)


def top_spenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_spenders(load_row_fact(spark, data_dir, ["status"]))


def category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_revenue(load_row_fact(spark, data_dir, ["status", "merchant_category"]))


def count_on_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, clock = _row_fact_and_clock(spark, data_dir, [])
    return reports.count_on_date(fact, clock.as_of)


def top_customers_gross_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_gross(load_row_fact(spark, data_dir, []))


def fraud_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fact rows labelled fraudulent. Only the customer-days with such a row are staged and windowed."""
    raw = read_feed(spark, data_dir)
    frauds = reports.fraud_alerts(cleaning.clean_copies(raw, raw.where("is_fraudulent")))
    days = frauds.select(F.col("customer_id").alias("_customer"), day_key("transaction_date").alias("_day")).distinct()
    on_days = lambda date: (F.col("customer_id") == F.col("_customer")) & (day_key(date) == F.col("_day"))
    near = cleaning.clean_copies(raw, raw.join(days, on_days(parse_date("transaction_date")), "left_semi"))
    whole_days = near.join(days, on_days("transaction_date"), "left_semi")
    return reports.fraud_alerts(enrichment.enrich_transactions(whole_days, feed_clock(raw).run_at))


def daily_volume_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_volume_history(load_row_fact(spark, data_dir, []))


def top_merchant_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_merchant_names(load_row_fact(spark, data_dir, ["status", "merchant_name"]))


def overall_fraud_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overall_fraud_rate(load_row_fact(spark, data_dir, ["is_fraudulent"]))


def customer_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer's fact rows. Only copies of that customer's transactions are deduplicated, staged and windowed."""
    raw = read_feed(spark, data_dir)
    own = reports.customer_transactions(cleaning.clean_copies(raw, raw.where(F.col("customer_id") == LOOKUP_CUSTOMER)), LOOKUP_CUSTOMER)
    return enrichment.enrich_transactions(own, feed_clock(raw).run_at)


# Monitoring


def transaction_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.transaction_kpis(load_risk_fact(spark, data_dir, ["transaction_timestamp", "status", "merchant_id"]))


def kpis_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpis_approx(load_risk_fact(spark, data_dir, ["transaction_timestamp", "status", "merchant_id"]))


def volume_by_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.volume_by_status(load_row_fact(spark, data_dir, ["status"]))


def volume_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.volume_by_type(load_row_fact(spark, data_dir, ["transaction_type"]))


def recent_daily_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.recent_daily_volume(load_row_fact(spark, data_dir, []))


def latency_percentiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.latency_percentiles_approx(load_row_fact(spark, data_dir, ["transaction_type", "processing_time_ms"]))


def daily_active_customers_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active_customers_approx(load_row_fact(spark, data_dir, []))


def rolling_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row of sums and sketches for each day, and answer the latest week, month and year of every date from them."""
    from ledgerflow.operators.rolling import daily_sketches, rolling_activity
    from ledgerflow.plans.inputs import stage

    return rolling_activity(stage(daily_sketches(load_row_fact(spark, data_dir, ["merchant_id", "processing_time_ms"])), "daily_activity"))


def service_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's day with the week before and add new alerts to the warehouse's alert table, which lasts."""
    fact = load_row_fact(spark, data_dir, ["channel", "status", "is_fraudulent", "processing_time_ms"])
    found = metrics.service_alerts(fact)
    metrics.append_alerts(found, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/service_alerts")
    return found


def data_quality_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every landing day of the feed, store the results as the quality table and return them."""
    from ledgerflow.plans.inputs import read_customer_export, read_merchant_export, read_type_seed
    from ledgerflow.plans.quality import quality_by_landing_day

    known = {
        "unknown_type": read_type_seed(spark, data_dir).select("transaction_type"),
        "unknown_customer": read_customer_export(spark, data_dir).select("customer_id"),
        "unknown_merchant": read_merchant_export(spark, data_dir).select("merchant_id"),
    }
    path = f"{new_run_dir(spark, 'quality')}/landing_days"
    write_parquet(quality_by_landing_day(read_feed(spark, data_dir), known), path)
    return spark.read.parquet(path)


def metrics_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monitoring snapshot of the fact and the input tables as JSON and return it."""
    from ledgerflow.operators.storage import table_storage_stats
    from ledgerflow.plans.inputs import table_path

    fact, clock = load_risk_fact(spark, data_dir, ["transaction_timestamp", "transaction_type", "status", "merchant_id"]), feed_clock(read_feed(spark, data_dir))
    tables = {name: table_path(data_dir, name) for name in ("txn_feed", "customer_export", "merchant_export",
                                                            "txn_type_seed")}
    snapshot = metrics.metrics_snapshot(fact, table_storage_stats(spark, tables), clock.now)
    path = f"{new_run_dir(spark, 'monitoring')}/metrics_snapshot"
    snapshot.write.mode("overwrite").json(path)
    return spark.read.schema(snapshot.schema).json(path)


def feed_clock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clock reports run on, as one row (useful to reproduce a report elsewhere)."""
    clock = feed_clock(read_feed(spark, data_dir))
    return spark.range(1).select(
        F.lit(clock.as_of).alias("as_of"), F.lit(clock.now).cast("timestamp").alias("now")
    )


# Publishing


def _etl_layout(spark: SparkSession, data_dir: str, label: str = "etl"):
    """Run the batch job over a data folder's feed into a fresh folder; returns (layout, stats, clock)."""
    from ledgerflow.plans.etl import Layout, run_etl
    from ledgerflow.plans.inputs import table_path

    clock = feed_clock(read_feed(spark, data_dir))
    root = new_run_dir(spark, label)
    stats = run_etl(spark, table_path(data_dir, "txn_feed"), root, clock.run_at, fmt="parquet")
    return Layout(root), stats, clock


def etl_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job over the data folder's feed; returns its run statistics."""
    return _etl_layout(spark, data_dir)[1]


def partition_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.operators.storage import partition_stats

    layout, _, _ = _etl_layout(spark, data_dir)
    return partition_stats(spark, layout.fact)


def table_storage_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage of the four input tables and of the fact and summaries a batch run publishes."""
    from ledgerflow.operators.storage import table_storage_stats
    from ledgerflow.plans.inputs import table_path

    layout, _, _ = _etl_layout(spark, data_dir)
    tables = {name: table_path(data_dir, name) for name in ("txn_feed", "customer_export", "merchant_export",
                                                            "txn_type_seed")}
    tables.update({"transactions_fact": layout.fact, "daily_transaction_summary": layout.customer_summary,
                   "merchant_daily_summary": layout.merchant_summary})
    return table_storage_stats(spark, tables)


def reconcile_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.etl import read_customer_summary, read_fact, read_merchant_summary, reconcile_summaries

    layout, _, _ = _etl_layout(spark, data_dir)
    return reconcile_summaries(read_fact(spark, layout.fact), read_customer_summary(spark, layout),
                               read_merchant_summary(spark, layout))


def day_partition_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact, then re-run its three latest business dates a day later."""
    import datetime as dt

    from ledgerflow.plans.etl import rerun_dates
    from ledgerflow.plans.inputs import table_path

    layout, _, clock = _etl_layout(spark, data_dir)
    dates = [clock.as_of - dt.timedelta(days=k) for k in range(3)] if clock.as_of else []
    return rerun_dates(spark, table_path(data_dir, "txn_feed"), layout.root, dates,
                       clock.run_at + dt.timedelta(days=1))


def export_fact_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.etl import export_fact, read_exported_fact

    path = f"{new_run_dir(spark, 'export')}/transactions_csv"
    export_fact(load_fact(spark, data_dir)[0], path, "csv", "gzip")
    return read_exported_fact(spark, path, "csv")


def export_fact_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.etl import export_fact, read_exported_fact

    path = f"{new_run_dir(spark, 'export')}/transactions_json"
    export_fact(load_fact(spark, data_dir)[0], path, "json", "gzip")
    return read_exported_fact(spark, path, "json")


def partition_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.etl import read_fact, write_by_month

    path = f"{new_run_dir(spark, 'monthly')}/transactions_by_month"
    write_by_month(load_fact(spark, data_dir)[0], path)
    return read_fact(spark, path)


# Warehouse


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def conform_fact_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the fact to the warehouse table and save it as the catalog table transactions_fact."""
    from ledgerflow.operators.warehouse import conform_fact_table

    fact, clock = load_fact(spark, data_dir)
    path = f"{new_run_dir(spark, 'warehouse')}/transactions_fact"
    conform_fact_table(fact, clock.run_at).write.mode("overwrite").option("path", path).saveAsTable(
        "transactions_fact"
    )
    return spark.table("transactions_fact")


def load_customer_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer export into an empty customer dimension, in place, and return it."""
    from ledgerflow.operators.warehouse import load_customer_dim, replace_table
    from ledgerflow.plans.inputs import read_customer_export
    from ledgerflow.schemas import CUSTOMER_DIM_SCHEMA

    clock = feed_clock(read_feed(spark, data_dir))
    stored = replace_table(_empty(spark, CUSTOMER_DIM_SCHEMA), "customers_dim")
    return replace_table(load_customer_dim(stored, read_customer_export(spark, data_dir), clock.run_at), "customers_dim")


def load_merchant_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the merchant export into an empty merchant dimension, in place, and return it."""
    from ledgerflow.operators.warehouse import load_merchant_dim, replace_table
    from ledgerflow.plans.inputs import read_merchant_export
    from ledgerflow.schemas import MERCHANT_DIM_SCHEMA

    clock = feed_clock(read_feed(spark, data_dir))
    stored = replace_table(_empty(spark, MERCHANT_DIM_SCHEMA), "merchants_dim")
    return replace_table(load_merchant_dim(stored, read_merchant_export(spark, data_dir), clock.run_at), "merchants_dim")


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of customers and merchants with its period; returns the customers'."""
    from ledgerflow.operators.warehouse import customer_history, merchant_history, replace_table
    from ledgerflow.plans.inputs import read_customer_export, read_merchant_export

    replace_table(merchant_history(None, read_merchant_export(spark, data_dir)), "merchants_history")
    return replace_table(customer_history(None, read_customer_export(spark, data_dir)), "customers_history")


def transaction_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every transaction with the customer and merchant data valid at its time, by year and month, and return it."""
    from ledgerflow.operators.warehouse import customer_history, merchant_history
    from ledgerflow.plans import mart
    from ledgerflow.plans.inputs import load_flagged_rows, read_customer_export, read_merchant_export, read_type_seed
    from ledgerflow.session import enough_partitions, working_tables

    customers = customer_history(None, read_customer_export(spark, data_dir))
    merchants = merchant_history(None, read_merchant_export(spark, data_dir))
    types = read_type_seed(spark, data_dir).dropDuplicates(["transaction_type"])
    path = f"{new_run_dir(spark, 'mart')}/transaction_mart"
    with working_tables(spark), enough_partitions(spark, read_feed(spark, data_dir).count()):
        wide = mart.transaction_mart(load_flagged_rows(spark, data_dir), customers, merchants, types)
        write_parquet(rebalanced(wide, mart.MART_PARTITIONS), path, partition_by=list(mart.MART_PARTITIONS))
    return spark.read.parquet(path).select(*mart.MART_COLUMNS)


def seed_transaction_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an empty transaction-type table twice from the seed rows, in place; the second pass adds nothing."""
    from ledgerflow.operators.warehouse import replace_table, seed_transaction_types
    from ledgerflow.plans.inputs import read_type_seed
    from ledgerflow.schemas import TXN_TYPE_SCHEMA

    seed = read_type_seed(spark, data_dir)
    current = replace_table(_empty(spark, TXN_TYPE_SCHEMA), "transaction_types_dim")
    for _ in range(2):
        current = replace_table(seed_transaction_types(current, seed), "transaction_types_dim")
    return current


def check_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the warehouse rules over the conformed fact, summaries and dimensions."""
    from ledgerflow.operators.warehouse import check_constraints, conform_fact_table

    fact, clock = load_fact(spark, data_dir)
    tables = {
        "transactions_fact": conform_fact_table(fact, clock.run_at),
        "daily_transaction_summary": summaries.customer_daily_summary(fact),
        "merchant_daily_summary": summaries.merchant_daily_summary(fact),
        "customers_dim": load_customer_dim_job(spark, data_dir),
        "merchants_dim": load_merchant_dim_job(spark, data_dir),
    }
    return check_constraints(tables)


def search_merchants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose names are trigram-similar to a misspelt query."""
    from ledgerflow.operators.search import search_merchants
    from ledgerflow.plans.inputs import read_merchant_export

    return search_merchants(read_merchant_export(spark, data_dir), "Golden Rivr", min_similarity=0.3)


def cluster_and_compact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact, then rewrite it into few sorted files for each day."""
    from ledgerflow.operators.warehouse import cluster_and_compact
    from ledgerflow.plans.etl import read_fact

    layout, _, _ = _etl_layout(spark, data_dir)
    path = f"{layout.root}/transactions_compacted"
    cluster_and_compact(read_fact(spark, layout.fact), path, "transaction_date", ("year", "month", "day"))
    return read_fact(spark, path)


def incremental_file_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's landing files in four batches, stopping after two and resuming."""
    from ledgerflow.plans.incremental import batches_for, load_incrementally

    feed = read_feed(spark, data_dir)
    clock = feed_clock(feed)
    files = feed.select("source_file").distinct().count()
    per_batch = batches_for(files, 4)
    root = new_run_dir(spark, "incremental")
    load_incrementally(spark, feed, root, clock.run_at, per_batch, max_batches=2)
    return load_incrementally(spark, feed, root, clock.run_at, per_batch)


def load_run_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed month by month into fresh tables and return the log of the runs."""
    from ledgerflow.plans.run_log import load_by_month

    feed = read_feed(spark, data_dir)
    return load_by_month(spark, feed, new_run_dir(spark, "monthly_loads"), feed_clock(feed).run_at)


def fact_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed month by month and return what each run inserted, updated or deleted in the fact."""
    from ledgerflow.plans.changes import record_changes

    return record_changes(spark, read_feed(spark, data_dir), new_run_dir(spark, "fact_changes"))


def data_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store which days the rows of every landing file reached, and return it."""
    from ledgerflow.plans.lineage import data_lineage

    path = f"{new_run_dir(spark, 'lineage')}/data_lineage"
    write_parquet(data_lineage(read_feed(spark, data_dir, [])), path)
    return spark.read.parquet(path)


def customer_lookup_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact by customer and tell what a lookup of each customer has to read."""
    from ledgerflow.plans.inputs import load_fact_by_customer
    from ledgerflow.session import working_tables
    from ledgerflow.sources.customer_table import customer_ranges, lookup_costs, write_by_customer

    path = f"{new_run_dir(spark, 'lookup')}/transactions_by_customer"
    with working_tables(spark):
        write_by_customer(load_fact_by_customer(spark, data_dir, customer_ranges), path)
    return lookup_costs(spark, path)


def backup_restore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the fact, both summaries and the three dimensions, restore them elsewhere and compare."""
    from ledgerflow.plans import backup

    layout, _, clock = _etl_layout(spark, data_dir)
    stored = {
        "transactions_fact": spark.read.parquet(layout.fact),
        "daily_transaction_summary": spark.read.parquet(layout.customer_summary),
        "merchant_daily_summary": spark.read.parquet(layout.merchant_summary),
        "customers_dim": load_customer_dim_job(spark, data_dir),
        "merchants_dim": load_merchant_dim_job(spark, data_dir),
        "transaction_types_dim": seed_transaction_types_job(spark, data_dir),
    }
    folder = backup.back_up(stored, f"{layout.root}/backups", clock.run_at)
    restored = backup.restore(spark, folder, f"{layout.root}/restored")
    return backup.compare_tables(stored, restored, backup.marks_of_backup(spark, folder))


# Load-test tables


GENERATION_START = "2026-01-05"
GENERATION_END = "2026-01-11"
GENERATION_SEED = 7


def generate_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One week of raw transactions over the exported customers and merchants, ten rows
    per customer on a weekday, so the volume grows with the customer table."""
    from ledgerflow.operators.generation import generate_transactions
    from ledgerflow.plans.inputs import read_customer_export, read_merchant_export

    customers = read_customer_export(spark, data_dir)
    per_day = 10 * customers.select("customer_id").distinct().count()
    return generate_transactions(customers, read_merchant_export(spark, data_dir), GENERATION_START, GENERATION_END,
                                 per_day=per_day, seed=GENERATION_SEED)


def inject_defects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with extra repeated rows and blanked merchant ids at the default rates."""
    from ledgerflow.operators.generation import inject_defects

    return inject_defects(read_feed(spark, data_dir), seed=GENERATION_SEED)


# Scheduled batches and models


def fraud_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer did before every transaction."""
    from ledgerflow.operators.behaviour import customer_behaviour
    from ledgerflow.plans.inputs import one_copy_each, repeated_ids
    from ledgerflow.session import enough_partitions

    feed = read_feed(spark, data_dir)
    with enough_partitions(spark, feed.count()):
        return customer_behaviour(cleaning.clean_rows(one_copy_each(feed, repeated_ids(feed))))


def compromised_merchants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose customers suffer fraud elsewhere within 30 days after a visit."""
    from ledgerflow.operators.compromise import compromised_merchants
    from ledgerflow.plans.inputs import stage

    columns = ["transaction_timestamp", "merchant_id", "is_fraudulent"]
    fact = load_row_fact(spark, data_dir, columns).select("customer_id", *columns)
    return compromised_merchants(stage(fact, "visits"))


def nightly_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact and summaries, then run the eighteen reports over the stored tables."""
    from ledgerflow.plans.etl import read_customer_summary, read_fact
    from ledgerflow.plans.nightly import run_nightly

    layout, _, clock = _etl_layout(spark, data_dir)
    return run_nightly(spark, read_fact(spark, layout.fact), read_customer_summary(spark, layout), clock,
                       f"{layout.root}/reports")


def fraud_score_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on transactions before the cutoff, store the model, reload it and score the rest."""
    from ledgerflow.plans import fraud_model
    from ledgerflow.plans.inputs import read_customer_export

    fact, _ = load_fact(spark, data_dir)
    customers = fraud_model.customer_attributes(read_customer_export(spark, data_dir))
    cutoff = fraud_model.DEFAULT_CUTOFF
    path = f"{new_run_dir(spark, 'models')}/fraud_score"
    fraud_model.save(fraud_model.train(fact, customers, cutoff), path, cutoff)
    model, stored_cutoff = fraud_model.load(spark, path)
    return fraud_model.score(model, fact, customers, stored_cutoff)
