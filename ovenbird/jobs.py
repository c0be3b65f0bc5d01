"""Runnable jobs: one ``(spark, location) -> DataFrame`` function per job.

``location`` is the folder holding the raw tables (``<name>.parquet``).  Each
job reads only the tables it needs, with their declared schemas, and returns
a lazy DataFrame unless the job's purpose is a write (refreshes, quarantine,
ledger and stream sinks), in which case it performs the write and returns
what was stored or reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ovenbird.plans import (baskets, complaints, drift, gold, history, identity, increments, learning, lineage, marts,
                            neighbours, quality, refresh, settlement, silver, telemetry, templates)
from ovenbird.plans.layers import REPORTING_DATE, Models, franchise_sales, published_columns, silver_columns
from ovenbird.session import source_tag, state_dir
from ovenbird.sources.bronze import (profile_tables, read_source, sample_rows, scan_sources, schema_report, table_path,
                                     validate_sources)
from ovenbird.sources.schemas import ARRIVALS, DECLARED
from ovenbird.sources.sinks import insert_if_absent, namespace_for, write_quarantine
from ovenbird.streaming import deliveries, incremental


def _raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    return read_source(spark, location, name)


# ----------------------------------------------------------------- silver

def silver_customers(spark: SparkSession, location: str) -> DataFrame:
    """Standardised customers, one row per customer ID."""
    return silver.silver_customers(_raw(spark, location, "sales_customers"))


def silver_franchises(spark: SparkSession, location: str) -> DataFrame:
    """Standardised franchise locations."""
    return silver.silver_franchises(_raw(spark, location, "sales_franchises"))


def silver_suppliers(spark: SparkSession, location: str) -> DataFrame:
    """Standardised suppliers with a strict approval flag."""
    return silver.silver_suppliers(_raw(spark, location, "sales_suppliers"))


def silver_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Validated till lines with masked cards and mismatch flags."""
    return silver.silver_transactions(_raw(spark, location, "sales_transactions"))


def silver_customer_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned reviews with extracted ratings and sentiment."""
    return silver.silver_customer_reviews(_raw(spark, location, "media_customer_reviews"))


def transaction_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Refused raw till lines, written to a quarantine table with reasons."""
    rejects = silver.transaction_rejects(_raw(spark, location, "sales_transactions"))
    return write_quarantine(rejects, "transaction_rejects", location)


def customer_duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    """Customer IDs that arrive more than once in the raw feed."""
    return marts.customer_duplicate_report(_raw(spark, location, "sales_customers"))


def customer_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Customer IDs grouped by shared email or phone, through chains."""
    return identity.customer_identity_clusters(silver_customers(spark, location))


def transaction_preview(spark: SparkSession, location: str) -> DataFrame:
    """Repeatable five-row preview of the cleaned transactions."""
    return marts.transaction_preview(silver_transactions(spark, location))


# ------------------------------------------------------------------- gold

def _gold_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Replace one gold table in full and return it as stored."""
    models = Models(spark, location)
    models.publish(name, namespace_for("gold"))
    return models[name]


def gold_dim_customers(spark: SparkSession, location: str) -> DataFrame:
    """Customer dimension, stored as a table."""
    return _gold_table(spark, location, "gold_dim_customers")


def gold_dim_suppliers(spark: SparkSession, location: str) -> DataFrame:
    """Supplier dimension, stored as a table."""
    return _gold_table(spark, location, "gold_dim_suppliers")


def gold_dim_franchises(spark: SparkSession, location: str) -> DataFrame:
    """Franchise dimension with its main supplier, stored as a table."""
    return _gold_table(spark, location, "gold_dim_franchises")


def gold_fact_sales(spark: SparkSession, location: str) -> DataFrame:
    """Enriched line-item sales fact, stored as a table."""
    return _gold_table(spark, location, "gold_fact_sales")


def gold_franchise_performance(spark: SparkSession, location: str) -> DataFrame:
    """Monthly franchise scorecard, stored as a table."""
    return _gold_table(spark, location, "gold_franchise_performance")


def gold_customer_ltv(spark: SparkSession, location: str) -> DataFrame:
    """Customer lifetime value, recency and segment (as of the reporting date), stored as a table."""
    return _gold_table(spark, location, "gold_customer_ltv")


def gold_product_performance(spark: SparkSession, location: str) -> DataFrame:
    """Chain-wide product revenue mix and rank, stored as a table."""
    return _gold_table(spark, location, "gold_product_performance")


def gold_review_sentiment(spark: SparkSession, location: str) -> DataFrame:
    """Franchise reputation scorecard, stored as a table."""
    return _gold_table(spark, location, "gold_review_sentiment")


# ------------------------------------------------------------------ marts

def country_month_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue, orders and customers per franchise country."""
    return marts.country_month_revenue(franchise_sales(spark, location))


def payment_method_mix(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue share of each payment method."""
    return marts.payment_method_mix(franchise_sales(spark, location))


def price_mismatch_by_franchise(spark: SparkSession, location: str) -> DataFrame:
    """Per franchise: mismatched till lines and the amount involved."""
    return marts.price_mismatch_by_franchise(silver_transactions(spark, location))


def customer_segment_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Customers and value per recency status and value segment."""
    return marts.customer_segment_matrix(Models(spark, location)["gold_customer_ltv"])


def franchise_top3_products(spark: SparkSession, location: str) -> DataFrame:
    """Three best-selling products per franchise and month."""
    return marts.franchise_top_products(franchise_sales(spark, location), 3)


def top_customers_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Ten most valuable customers of each country."""
    return marts.top_customers_by_country(Models(spark, location)["gold_customer_ltv"], 10)


def review_sentiment_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Monthly sentiment counts and mean rating per franchise."""
    return marts.review_sentiment_monthly(silver_customer_reviews(spark, location))


def reputation_vs_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Reputation tier beside total sales, per franchise."""
    models = Models(spark, location)
    return marts.reputation_vs_revenue(models["gold_review_sentiment"], models["gold_franchise_performance"])


def franchise_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """Daily revenue, orders and units per franchise."""
    return marts.franchise_daily_sales(silver_transactions(spark, location))


def rating_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Frequency of every extracted star rating."""
    return marts.rating_distribution(silver_customer_reviews(spark, location))


def purchase_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Monthly purchase cohorts and their retention."""
    return marts.purchase_cohorts(franchise_sales(spark, location))


def supplier_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Revenue through each main supplier's franchises."""
    return marts.supplier_revenue(franchise_sales(spark, location),
                                  Models(spark, location)["gold_dim_franchises"])


def supplier_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Franchises, reviews and reputation behind each supplier."""
    return marts.supplier_scorecard(silver_suppliers(spark, location), silver_franchises(spark, location),
                                    silver_customer_reviews(spark, location))


def settled_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Merge till lines and receipts into the ledger that holds each
    transaction once, at its last received total."""
    return settlement.merge_into_ledger(
        spark, f"settled_transactions_{source_tag(location)}",
        silver_transactions(spark, location), _raw(spark, location, "till_receipts"))


def late_transaction_report(spark: SparkSession, location: str) -> DataFrame:
    """Till lines that arrive days late, per franchise and delay band."""
    return settlement.late_transaction_report(_raw(spark, location, "sales_transactions"),
                                              _raw(spark, location, "till_receipts"))


def monthly_revenue_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Revenue known at each month's close beside the revenue known now."""
    receipts = _raw(spark, location, "till_receipts")
    ledger = settlement.merged(settlement.entries(silver_transactions(spark, location), receipts))
    return settlement.monthly_revenue_restatement(settlement.settled(ledger), receipts)


def approx_franchise_month_customers(spark: SparkSession, location: str) -> DataFrame:
    """Monthly franchise revenue with estimated distinct customers."""
    return marts.approx_franchise_month_customers(franchise_sales(spark, location))


def approx_product_reach(spark: SparkSession, location: str) -> DataFrame:
    """Product revenue with estimated distinct customers and franchises."""
    return marts.approx_product_reach(franchise_sales(spark, location))


def review_sentiment_model(spark: SparkSession, location: str) -> DataFrame:
    """Predicted sentiment of reviews that carry no rating."""
    return learning.review_sentiment_model(silver_customer_reviews(spark, location))


def complaint_words(spark: SparkSession, location: str) -> DataFrame:
    """Words that set each franchise's negative reviews apart."""
    return complaints.complaint_words(silver_customer_reviews(spark, location))


# ---------------------------------------------------------------- quality

def silver_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """The sixteen silver checks."""
    return quality.silver_quality_report(Models(spark, location))


def gold_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """The twenty gold checks."""
    return quality.gold_quality_report(Models(spark, location).for_checks())


def unique_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Repeated keys of every unique check."""
    return quality.unique_key_violations(Models(spark, location).for_checks())


def null_key_counts(spark: SparkSession, location: str) -> DataFrame:
    """NULL counts of every not-null check."""
    return quality.null_key_counts(Models(spark, location).for_checks())


def accepted_value_violations(spark: SparkSession, location: str) -> DataFrame:
    """Values outside every declared domain."""
    return quality.accepted_value_report(Models(spark, location))


def referential_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Child keys without a parent, per relationship check."""
    return quality.referential_orphans(Models(spark, location).for_checks())


def mart_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Revenue and rows of silver lines, fact and marts, cross-checked."""
    m = Models(spark, location)
    return quality.mart_reconciliation(m["silver_transactions"], m["gold_fact_sales"],
                                       m["gold_franchise_performance"], m["gold_customer_ltv"],
                                       m["gold_product_performance"])


def card_exposure_audit(spark: SparkSession, location: str) -> DataFrame:
    """Text columns of silver and gold that hold card-length digit runs."""
    return quality.card_exposure_audit(Models(spark, location))


def table_profile(spark: SparkSession, location: str) -> DataFrame:
    """Column types, row counts and NULL counts of the raw tables."""
    return profile_tables({name: spark.read.parquet(table_path(location, name))
                           for name in DECLARED})


def table_samples(spark: SparkSession, location: str) -> DataFrame:
    """Five rows of every raw table, as JSON."""
    return sample_rows({name: spark.read.parquet(table_path(location, name)) for name in DECLARED | ARRIVALS})


def bronze_schema_validation(spark: SparkSession, location: str) -> DataFrame:
    """Declared versus stored schema of every raw table, each read once with
    its declared schema; a missing or mistyped required column stops the run."""
    validate_sources(spark, location)
    scan_sources(spark, location)
    return schema_report(spark, location)


# ---------------------------------------------------------------- refresh

def silver_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Publish the silver views and return their checks."""
    return refresh.silver_refresh(spark, location)


def gold_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Write the eight gold tables; return rows written per table."""
    return refresh.gold_refresh(spark, location, REPORTING_DATE)


def gated_refresh(spark: SparkSession, location: str) -> DataFrame:
    """The gated daily refresh; returns the check report."""
    return refresh.gated_refresh(spark, location, REPORTING_DATE)


def ci_trial_build(spark: SparkSession, location: str) -> DataFrame:
    """The gated refresh into isolated CI namespaces."""
    return refresh.ci_trial_build(spark, location, REPORTING_DATE)


def downstream_trial_build(spark: SparkSession, location: str, model: str = "silver_customers") -> DataFrame:
    """A trial build of one changed model and everything that reads it."""
    return refresh.ci_trial_build(spark, location, REPORTING_DATE, model=model)


# -------------------------------------------------------------- telemetry

def _events(spark: SparkSession, location: str) -> DataFrame:
    return _raw(spark, location, "pipeline_events")


def _lines(spark: SparkSession, location: str) -> DataFrame:
    return _raw(spark, location, "task_log_lines")


def failure_events(spark: SparkSession, location: str) -> DataFrame:
    """Task-failure events with their payload unpacked."""
    return telemetry.failure_events(_events(spark, location))


def rejected_events(spark: SparkSession, location: str) -> DataFrame:
    """Bus events left out of the failure path, quarantined with a reason."""
    return write_quarantine(telemetry.rejected_events(_events(spark, location)),
                            "rejected_events", location)


def first_per_day(spark: SparkSession, location: str) -> DataFrame:
    """Failure events labelled admitted or suppressed by the daily breaker."""
    return telemetry.first_per_day(failure_events(spark, location))


def claim_ledger_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Merge today's claims into the claim ledger without overwriting any."""
    rows = telemetry.claims_ledger_rows(failure_events(spark, location))
    return insert_if_absent(rows, state_dir(spark, "ledgers", "claims", location), "attempt_key")


def dispatch_replay(spark: SparkSession, location: str) -> DataFrame:
    """Failure deliveries in arrival order, and which ones start a repair."""
    return telemetry.dispatch_replay(failure_events(spark, location), _raw(spark, location, "event_deliveries"))


def admission_daily_summary(spark: SparkSession, location: str) -> DataFrame:
    """Failures seen, admitted and suppressed per UTC day."""
    return telemetry.admission_daily_summary(first_per_day(spark, location))


def failed_after_retry(spark: SparkSession, location: str) -> DataFrame:
    """Task runs whose retry failed too."""
    return telemetry.failed_after_retry(failure_events(spark, location))


def log_tail(spark: SparkSession, location: str) -> DataFrame:
    """Last 300 lines of every failed attempt's log."""
    return telemetry.log_tail(_lines(spark, location), 300)


def task_output_tail(spark: SparkSession, location: str) -> DataFrame:
    """Last 200 lines of every failed attempt's log."""
    return telemetry.task_output_tail(_lines(spark, location), 200)


def classify_failures(spark: SparkSession, location: str) -> DataFrame:
    """Error type, model and column of every failed attempt."""
    return telemetry.classify_failures(_lines(spark, location), 300)


def model_failure_hotspots(spark: SparkSession, location: str) -> DataFrame:
    """Models ranked by failures per error type."""
    return telemetry.model_failure_hotspots(classify_failures(spark, location))


def failure_triage(spark: SparkSession, location: str) -> DataFrame:
    """Admitted failures with log tail and diagnosis."""
    return telemetry.failure_triage(failure_events(spark, location), _lines(spark, location))


def change_risk(spark: SparkSession, location: str) -> DataFrame:
    """Risk level and failed rules of every repair change."""
    return telemetry.change_risk(_raw(spark, location, "change_files"))


def repair_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """The next failure after every repair, and whether its error is the same."""
    return telemetry.repair_outcomes(_raw(spark, location, "change_files"), failure_events(spark, location),
                                     _lines(spark, location))


def change_risk_summary(spark: SparkSession, location: str) -> DataFrame:
    """Repair changes per error type and risk level."""
    return telemetry.change_risk_summary(change_risk(spark, location))


def failure_type_model(spark: SparkSession, location: str) -> DataFrame:
    """Predicted error type of attempts without a repair change."""
    return learning.failure_type_model(_lines(spark, location), _raw(spark, location, "change_files"))


def missing_column_context(spark: SparkSession, location: str) -> DataFrame:
    """Upstream relations of each missing-column failure and whether they hold
    the missing column.  Raw columns are those stored, whatever is declared."""
    raw = {name: spark.read.parquet(table_path(location, name)).columns for name in refresh.SILVER_SOURCES}
    return lineage.missing_column_context(classify_failures(spark, location), raw | silver_columns(spark),
                                          published_columns(spark))


# -------------------------------------------------------------- streaming

def silver_transactions_stream(spark: SparkSession, location: str) -> DataFrame:
    """Silver transactions maintained by a checkpointed stream."""
    return incremental.silver_transactions_stream(spark, location)


def silver_customer_reviews_stream(spark: SparkSession, location: str) -> DataFrame:
    """Silver reviews maintained by a checkpointed stream."""
    return incremental.silver_customer_reviews_stream(spark, location)


def failure_events_stream(spark: SparkSession, location: str) -> DataFrame:
    """Failure events unpacked by a checkpointed stream."""
    return incremental.failure_events_stream(spark, location)


def failure_admission_stream(spark: SparkSession, location: str) -> DataFrame:
    """Streaming circuit breaker: one admitted failure per attempt key."""
    return incremental.failure_admission_stream(spark, location)



# ---------------------------------------------------- history and increments

# When the marts were last refreshed before the new till lines came.
LAST_REFRESH = dt.datetime(2024, 12, 1, 6, tzinfo=dt.timezone.utc)


def incremental_sales_marts(spark: SparkSession, location: str) -> DataFrame:
    """The stored sales marts after new, late and corrected lines; only months
    with such lines are rewritten."""
    models = Models(spark, location)
    models.publish("gold_product_performance", namespace_for("gold"))
    return increments.refresh_scorecard(models.sales(), _raw(spark, location, "till_receipts"), LAST_REFRESH,
                                        state_dir(spark, "marts", "franchise_performance", location))


def customer_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Every customer's recency status and value segment over time, merged into
    the stored history."""
    return history.merge_history(Models(spark, location).sales(), REPORTING_DATE,
                                 state_dir(spark, "history", "customer_status", location))


def point_in_time_sales(spark: SparkSession, location: str) -> DataFrame:
    """Every till line with what was known of its customer and franchise."""
    return history.point_in_time_sales(settled_transactions(spark, location), customer_status_history(spark, location),
                                       silver_customer_reviews(spark, location))


def customer_survival_curve(spark: SparkSession, location: str) -> DataFrame:
    """Share of customers still buying after each number of days, per country."""
    return history.survival_curve(silver_transactions(spark, location), silver_customers(spark, location), REPORTING_DATE)


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Products bought on the same day, with support, confidence and lift."""
    return baskets.products_bought_together(silver_transactions(spark, location))


def dispatch_claims_stream(spark: SparkSession, location: str) -> DataFrame:
    """One repair claim per job, task and day of processing, with expiry."""
    return deliveries.dispatch_claims_stream(spark, location)


def failure_delivery_stream(spark: SparkSession, location: str) -> DataFrame:
    """Failures matched with their deliveries, and those never delivered."""
    return deliveries.failure_delivery_stream(spark, location)


def neighbour_customer_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimated customers that franchises of one district share."""
    return neighbours.neighbour_customer_overlap(silver_transactions(spark, location), silver_franchises(spark, location))


def column_drift_report(spark: SparkSession, location: str) -> DataFrame:
    """Columns whose values moved from one month to the next, told from stored
    monthly summaries."""
    return drift.column_drift(
        [("sales_transactions", _raw(spark, location, "sales_transactions"), "dateTime", ("quantity", "unitPrice", "totalPrice")),
         ("silver_customer_reviews", silver_customer_reviews(spark, location), "review_date", ("star_rating", "review_char_length"))],
        state_dir(spark, "summaries", "columns", location))


def log_message_templates(spark: SparkSession, location: str) -> DataFrame:
    """Message templates of failed attempts' logs, with counts per error type."""
    return templates.log_message_templates(_lines(spark, location), classify_failures(spark, location))
