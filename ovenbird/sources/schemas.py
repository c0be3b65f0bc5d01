"""Declared schemas of the raw (bronze) tables.

Each source system lands one table.  The declared column list and types are
the schema the cleaning jobs are written against; a refresh validates them
before it reads any rows (see ``sources.bronze.validate_sources``).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw sales and review tables, in the sources' camelCase.
SALES_TRANSACTIONS = (
    "transactionID bigint, customerID bigint, franchiseID bigint, dateTime timestamp, "
    "product string, quantity bigint, unitPrice bigint, totalPrice bigint, "
    "paymentMethod string, cardNumber bigint"
)
SALES_CUSTOMERS = (
    "customerID bigint, first_name string, last_name string, email_address string, "
    "phone_number string, address string, city string, state string, country string, "
    "continent string, postal_zip_code bigint, gender string, customer_loyalty_score double"
)
SALES_FRANCHISES = (
    "franchiseID bigint, name string, city string, district string, zipcode string, "
    "country string, size string, longitude double, latitude double, supplierID bigint"
)
SALES_SUPPLIERS = (
    "supplierID bigint, name string, ingredient string, continent string, city string, "
    "district string, size string, longitude double, latitude double, approved string"
)
MEDIA_CUSTOMER_REVIEWS = (
    "new_id bigint, franchiseID bigint, review_date timestamp, review string"
)

# Telemetry of the refresh itself.
PIPELINE_EVENTS = (
    "event_id bigint, ts timestamp, source string, detail_type string, detail string"
)
TASK_LOG_LINES = (
    "dag_id string, run_id string, task_id string, try_number int, line_no bigint, "
    "message string"
)
CHANGE_FILES = (
    "change_id bigint, dag_id string, task_id string, run_id string, error_type string, "
    "path string, added bigint, removed bigint"
)

# Arrival records, written by the receiving side.
TILL_RECEIPTS = (
    "receipt_id bigint, transactionID bigint, arrived_at timestamp, totalPrice bigint"
)
EVENT_DELIVERIES = "delivery_id bigint, event_id bigint, arrived_at timestamp"

# The JSON payload of a failure event on the bus.
FAILURE_DETAIL = (
    "dag_id string, task_id string, run_id string, try_number string, log_url string"
)

DECLARED: dict[str, str] = {
    "sales_transactions": SALES_TRANSACTIONS,
    "sales_customers": SALES_CUSTOMERS,
    "sales_franchises": SALES_FRANCHISES,
    "sales_suppliers": SALES_SUPPLIERS,
    "media_customer_reviews": MEDIA_CUSTOMER_REVIEWS,
    "pipeline_events": PIPELINE_EVENTS,
    "task_log_lines": TASK_LOG_LINES,
    "change_files": CHANGE_FILES,
}

# Tables that say when rows of the others arrived.  A refresh needs none of them.
ARRIVALS: dict[str, str] = {
    "till_receipts": TILL_RECEIPTS,
    "event_deliveries": EVENT_DELIVERIES,
}

# Declared columns a refresh can run without (the loyalty score is optional).
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {
    "sales_customers": frozenset({"customer_loyalty_score"}),
}


def declared_schema(table: str) -> StructType:
    """The declared ``StructType`` of a raw table."""
    return StructType.fromDDL((DECLARED | ARRIVALS)[table])
