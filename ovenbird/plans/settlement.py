"""Till lines settled by their receipts: a ledger that holds each transaction
once, how late lines arrive, and what lateness does to closed months.

The receiving side writes a receipt for every till line it gets.  A line that
is sent again has one more, and a corrected line's receipt has the new total,
so the last receipt of a transaction has the total that counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ovenbird.functions.cleaning import price_mismatch
from ovenbird.functions.dates import SECONDS_PER_DAY, month_start, utc_date, whole_units
from ovenbird.functions.labels import threshold_label
from ovenbird.plans.silver import SILVER_TRANSACTION_COLUMNS
from ovenbird.session import shared_root
from ovenbird.sources.parted import part_folders, read_parts, replace_parts

LINE_COLUMNS = SILVER_TRANSACTION_COLUMNS[1:]
# Transaction IDs that one stored part of the ledger spans.
ID_RANGE = 10_000_000

# Days from which a late line belongs to the next band.
DELAY_BANDS = (1, 7, 30)

# Hour (UTC) of the first day of a month at which the month before closes.
CLOSING_HOUR = 6


def _receipt() -> Column:
    """A receipt that compares by arrival, then by its own ID."""
    return F.struct("arrived_at", "receipt_id", "totalPrice")


def entries(transactions: DataFrame, receipts: DataFrame) -> list[DataFrame]:
    """Silver till lines and receipts as entries of the ledger."""
    return [transactions.select("transaction_id", F.struct(*LINE_COLUMNS).alias("line")),
            receipts.where(F.col("transactionID").isNotNull())
            .select(F.col("transactionID").alias("transaction_id"), _receipt().alias("receipt"))]


def merged(parts: Sequence[DataFrame]) -> DataFrame:
    """One entry per transaction: its smallest line (by the columns in order,
    NULLs last) and its last receipt.

    Both are kept by comparison alone, so neither the order of merges nor a
    repeated merge matters.  A receipt may come before its line and waits.
    """
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # The ordered form holds the whole line, so the line itself needn't travel with it.
    fields = [f for c in LINE_COLUMNS for f in (F.col(f"line.{c}").isNull().alias(f"no_{c}"), F.col(f"line.{c}"))]
    order = F.when(F.col("line").isNotNull(), F.struct(*fields))
    first = every.select("transaction_id", order.alias("_line"), "receipt").groupBy("transaction_id").agg(
        F.min("_line").alias("_line"), F.max("receipt").alias("receipt"))
    line = F.when(F.col("_line").isNotNull(), F.struct(*(F.col(f"_line.{c}") for c in LINE_COLUMNS)))
    return first.select("transaction_id", line.alias("line"), "receipt")


def settled(ledger: DataFrame) -> DataFrame:
    """The ledger's till lines, each with the total of its last receipt."""
    total = F.when(F.col("receipt").isNotNull(), F.col("receipt.totalPrice")).otherwise(F.col("total_price"))
    return (ledger.where(F.col("line").isNotNull()).select("transaction_id", "line.*", "receipt")
            .withColumn("total_price", total)
            .withColumn("has_price_mismatch", price_mismatch("total_price", "quantity", "unit_price"))
            .select(*SILVER_TRANSACTION_COLUMNS))


def ledger_root(spark: SparkSession, name: str) -> str:
    """Where the ledger ``name`` is stored."""
    return f"{shared_root(spark)}/ledgers/{name}"


def merge_into_ledger(spark: SparkSession, name: str, transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Merge till lines and receipts into the stored ledger ``name`` and return
    its settled lines.

    Entries are stored by ranges of transaction IDs.  Only ranges whose entries
    change are rewritten, and the ledger moves on in one step when all of them
    are written, so a merge that stops anywhere leaves it as it was.
    """
    root, incoming = ledger_root(spark, name), merged(entries(transactions, receipts))
    schema = incoming.schema
    part = F.floor(F.col("transaction_id") / F.lit(ID_RANGE)).cast("string")

    def checksums(ledger: DataFrame) -> DataFrame:
        return ledger.groupBy(part.alias("part")).agg(F.bit_xor(F.xxhash64("transaction_id", "line", "receipt")).alias("sum"))

    if part_folders(spark, root):
        stored = read_parts(spark, root, schema)
        incoming = merged([incoming, stored])
        known = {r["part"]: r["sum"] for r in checksums(stored).collect()}  # one row a range
        touched = [r["part"] for r in checksums(incoming).collect() if known.get(r["part"]) != r["sum"]]
        if touched:
            replace_parts(incoming.where(part.isin(touched)), root, part, touched)
    else:
        replace_parts(incoming, root, part, [])
    return settled(read_parts(spark, root, schema))


def late_transaction_report(raw: DataFrame, receipts: DataFrame, bands: Sequence[int] = DELAY_BANDS) -> DataFrame:
    """Till lines that arrive days after their sale, per franchise and delay
    band.  A line is a transaction, franchise and sale time, valid or not; it
    arrives with its transaction's first receipt."""
    ends = [f"{a}-{b - 1} days" for a, b in zip(bands, bands[1:])] + [f"{bands[-1]}+ days"]
    lines = raw.select("transactionID", F.col("franchiseID").alias("franchise_id"), "dateTime") \
        .where(F.col("transactionID").isNotNull() & F.col("dateTime").isNotNull()).distinct()
    arrivals = receipts.groupBy("transactionID").agg(F.min("arrived_at").alias("_arrived"))
    delay = whole_units(F.col("dateTime"), F.col("_arrived"), SECONDS_PER_DAY).cast("int")
    counts = (lines.join(arrivals, "transactionID").withColumn("_days", delay)
              .withColumn("delay_band", threshold_label(F.col("_days"), list(zip(bands, ends))[::-1], below="on time"))
              .groupBy("franchise_id", "delay_band")
              .agg(F.count(F.lit(1)).alias("late_lines"), F.max("_days").alias("longest_delay_days")))
    measured = F.sum("late_lines").over(Window.partitionBy("franchise_id"))
    return counts.withColumn("measured_lines", measured).where(F.col("delay_band") != "on time")


def closing_month(arrived: Column) -> Column:
    """The first month that is still open, or just closing, at an arrival."""
    return month_start(utc_date(F.timestamp_micros(F.unix_micros(arrived) - CLOSING_HOUR * 3_600_000_000 - 1)))


def monthly_revenue_restatement(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Revenue per franchise and month as known when the month closed and as
    known now, with the late and the corrected lines between the two.

    ``lines`` are settled.  Receipts are first reduced to the last one of each
    transaction and closing month.
    """
    known = receipts.groupBy(F.col("transactionID").alias("transaction_id"),
                             closing_month(F.col("arrived_at")).alias("_closing")) \
        .agg(F.max(_receipt()).alias("_receipt"))
    own = lines.where(F.col("transaction_date").isNotNull()).select(
        "transaction_id", "franchise_id", month_start(F.col("transaction_date")).alias("sales_month"), "total_price")
    at_close = own.join(known, "transaction_id", "left").groupBy(*own.columns).agg(
        F.count("_receipt").alias("_receipts"),
        F.max(F.when(F.col("_closing") <= F.col("sales_month"), F.col("_receipt"))).alias("_last"))
    late = (F.col("_receipts") > 0) & F.col("_last").isNull()
    total = F.when(F.col("_receipts") == 0, F.col("total_price")).otherwise(F.col("_last.totalPrice"))
    zero = F.lit(0).cast("long")
    return at_close.select("franchise_id", "sales_month", "total_price", late.alias("_late"), total.alias("_total")) \
        .groupBy("franchise_id", "sales_month").agg(
            F.coalesce(F.sum("_total"), zero).alias("revenue_at_close"),
            F.coalesce(F.sum("total_price"), zero).alias("revenue_now"),
            F.count_if("_late").alias("late_lines"),
            F.count_if(~F.col("_late") & ~F.col("_total").eqNullSafe(F.col("total_price"))).alias("corrected_lines"))
