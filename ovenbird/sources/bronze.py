"""Readers for the raw tables, schema validation and table profiles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.sources.parts import check_new_parts, part_types
from ovenbird.sources.schemas import ARRIVALS, DECLARED, OPTIONAL_COLUMNS, declared_schema


class SchemaMismatch(RuntimeError):
    """A required raw column is missing or has another type."""


def table_path(location: str, name: str) -> str:
    """Where a raw table lives: ``<location>/<name>.parquet`` (a file or a
    folder of part files)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def found_types(spark: SparkSession, location: str, name: str) -> dict[str, str]:
    """Columns that every part file of a table stores, with their types.
    Only footers are read."""
    table = spark.read.parquet(table_path(location, name))
    found = list(part_types(spark, table.inputFiles()).values()) \
        or [{f.name: f.dataType.simpleString() for f in table.schema}]
    return {c: t for c, t in found[0].items() if all(f.get(c) == t for f in found)}


def mismatches(name: str, found: Mapping[str, str]) -> list[str]:
    """Required columns of a table that are missing or have another type."""
    optional = OPTIONAL_COLUMNS.get(name, frozenset())
    wanted = {f.name: f.dataType.simpleString() for f in declared_schema(name) if f.name not in optional}
    return [f"{name}.{c}: declared {t}, found {found.get(c, 'nothing')}" for c, t in wanted.items() if found.get(c) != t]


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan a raw table with its declared schema.

    Only the declared columns are read, so Catalyst prunes the scan to the
    columns a model uses and pushes its filters into the Parquet reader.  A
    declared optional column that is absent from the files reads as NULL; a
    missing or mistyped required one raises ``SchemaMismatch``.
    """
    check_source(spark, location, name)
    return spark.read.schema(declared_schema(name)).parquet(table_path(location, name))


def check_source(spark: SparkSession, location: str, name: str) -> None:
    """Stop if any part file of a table lacks a required column or stores it
    with another type."""
    table = spark.read.parquet(table_path(location, name))
    problems = mismatches(name, {f.name: f.dataType.simpleString() for f in table.schema})
    files = table.inputFiles()
    if not problems and len(files) > 1:
        problems = check_new_parts(spark, location, name, (DECLARED | ARRIVALS)[name], files,
                                   lambda types: mismatches(name, types))
    if problems:
        raise SchemaMismatch("raw schema check failed: " + "; ".join(problems))


def schema_report(spark: SparkSession, location: str,
                  tables: Iterable[str] = tuple(DECLARED)) -> DataFrame:
    """One row per table and column comparing the declared and the stored
    schema: ``table_name, column_name, declared_type, found_type, present,
    matches, required``.  Only footers are read."""
    rows = []
    for name in tables:
        declared = declared_schema(name)
        found = found_types(spark, location, name)
        optional = OPTIONAL_COLUMNS.get(name, frozenset())
        declared_names = set()
        for field in declared:
            declared_names.add(field.name)
            d_type = field.dataType.simpleString()
            f_type = found.get(field.name)
            rows.append((name, field.name, d_type, f_type, f_type is not None,
                         f_type == d_type, field.name not in optional))
        for col_name, f_type in found.items():
            if col_name not in declared_names:
                rows.append((name, col_name, None, f_type, True, False, False))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, declared_type string, found_type string, "
        "present boolean, matches boolean, required boolean",
    )


def validate_sources(spark: SparkSession, location: str,
                     tables: Iterable[str] = tuple(DECLARED)) -> None:
    """Stop a refresh before it reads rows when a required column is missing
    or mistyped."""
    for name in tables:
        check_source(spark, location, name)


def scan_sources(spark: SparkSession, location: str, tables: Iterable[str] = tuple(DECLARED)) -> dict[str, int]:
    """Read every row of the tables with their declared schemas, once, and
    return the number of rows.  A value that cannot be read as declared stops
    the scan."""
    counts = [read_source(spark, location, name).agg(
        F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows"),
        F.array(*(F.count(f"`{f.name}`") for f in declared_schema(name))).alias("values")) for name in tables]
    return {row["name"]: row["rows"] for row in reduce(DataFrame.unionByName, counts).collect()}


def sample_rows(tables: Mapping[str, DataFrame], n: int = 5) -> DataFrame:
    """``n`` rows of every table (all, if it has fewer), each as one JSON object
    with every column, NULLs included: ``table_name, sample_no, row_json``.

    Spark reads only as many parts of a table as it takes to find ``n`` rows.
    """
    options = {"ignoreNullFields": "false", "timeZone": "UTC",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    rows = []
    for name, df in tables.items():
        samples = df.select(F.to_json(F.struct("*"), options)).take(n)
        rows += [(name, i, row[0]) for i, row in enumerate(samples, 1)]
    return next(iter(tables.values())).sparkSession.createDataFrame(
        rows, "table_name string, sample_no int, row_json string")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Describe tables: one row per table and column with its 1-based
    position, type, the table's row count and the column's NULL count.

    Each table is scanned once: one aggregate computes the row count and every
    column's NULL count together, then ``stack`` turns the counts into rows.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}")
                 for i, f in enumerate(fields)]
        counts = df.agg(*aggs)
        stack_args = ", ".join(
            f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', _n{i}"
            for i, f in enumerate(fields))
        part = counts.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("row_count"),
            F.expr(f"stack({len(fields)}, {stack_args}) as (position, column_name, data_type, null_count)"),
        )
        parts.append(part.select(
            "table_name", "column_name", F.col("position").cast("int").alias("position"),
            "data_type", "row_count", F.col("null_count").cast("long").alias("null_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

