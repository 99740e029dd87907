"""Delivery checks: is each landed file complete, how is it encoded, which
landing of a file is the current one.

Every landed line is reduced to one bit and a UTF-8 validity flag, which are
combined map-side, so a very large or very hot landing costs one pass, little
memory and no skewed task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstat.config import EXPORT_COLUMNS
from panelstat.functions import cells
from panelstat.sources.raw import Landing

REPORT_COLUMNS = [
    "delivery_id", "source_file", "export", "landed_lines", "repeated_lines",
    "complete", "encoding", "header_ok", "is_current",
]
CURRENT_COLUMNS = ["source_file", "export", "landings", "delivery_id", "received_at", "status"]

_BOM = bytes.fromhex("efbbbf")


def line_summary(lines: DataFrame) -> DataFrame:
    """Per (export, delivery_id): line rows, distinct line numbers, range,
    UTF-8 validity of every line and the raw bytes of line 1.

    Each run of 64 consecutive lines becomes one row with a bit for every line
    seen. Lines mostly lie in order, so nearly all of that is done before the
    shuffle. The bytes of line 1 come from a separate pass over first lines
    only, deduplicated on the bytes themselves (copies of a line are identical).
    """
    runs = (
        lines.select("export", "delivery_id", "line_no", cells.line_word(F.col("line_no")).alias("run"),
                     F.expr("is_valid_utf8(cast(raw as string))").alias("valid"))
        .groupBy("export", "delivery_id", "run")
        .agg(F.count(F.lit(1)).alias("copies"), F.bit_or(cells.line_bit(F.col("line_no"))).alias("seen"),
             F.min("line_no").alias("first"), F.max("line_no").alias("last"), F.bool_and("valid").alias("valid"))
    )
    summary = runs.groupBy("export", "delivery_id").agg(
        # Lines without a number count as one line.
        F.sum(F.coalesce(F.bit_count("seen"), F.lit(1))).alias("landed_lines"),
        F.sum("copies").alias("line_rows"),
        F.min("first").alias("min_line"),
        F.max("last").alias("max_line"),
        F.bool_and("valid").alias("all_valid"),
    )
    first_lines = (
        lines.where(F.col("line_no") == 1)
        .select("export", "delivery_id", "raw")
        .distinct()
        # One header per delivery even if its copies ever differed (small:
        # one row per delivery).
        .groupBy("export", "delivery_id")
        .agg(F.min("raw").alias("first_raw"))
    )
    return summary.join(first_lines, ["export", "delivery_id"], "left")


def _header_ok(export: F.Column, header: F.Column) -> F.Column:
    """The header names every column its export layout needs."""
    expr = F.lit(False)
    for name, columns in reversed(list(EXPORT_COLUMNS.items())):
        has_all = F.lit(True)
        for column in columns.values():
            has_all = has_all & F.array_contains(header, F.lit(column))
        expr = F.when(export == F.lit(name), has_all).otherwise(expr)
    return F.coalesce(expr & header.isNotNull(), F.lit(False))


def validate_landings(landing: Landing) -> DataFrame:
    """One row per delivery with completeness, repeats, encoding, header check
    and whether it is the current landing of its file.

    Extra columns used downstream: ``header`` (the cleaned header names),
    ``line_count`` and ``received_at``.
    """
    summary = line_summary(landing.all_lines())
    d = landing.deliveries.join(summary, ["delivery_id", "export"], "left")
    landed = F.coalesce(F.col("landed_lines"), F.lit(0)).cast("bigint")
    complete = (landed == F.col("line_count")) & (
        (landed == 0) | ((F.col("min_line") == 1) & (F.col("max_line") == F.col("line_count")))
    )
    encoding = (
        F.when(~F.coalesce(F.col("all_valid"), F.lit(True)), F.lit("latin-1"))
        .when(F.substring("first_raw", 1, 3) == F.lit(_BOM), F.lit("utf-8-bom"))
        .otherwise(F.lit("utf-8"))
    )
    d = d.select(
        "delivery_id", "source_file", "export", "received_at", "line_count",
        landed.alias("landed_lines"),
        (F.coalesce(F.col("line_rows"), F.lit(0)) - landed).cast("bigint").alias("repeated_lines"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        encoding.alias("encoding"),
        "first_raw",
    )
    header_line = cells.decode_line(F.col("first_raw"), F.lit(1), F.col("encoding"))
    header = F.when(
        F.col("first_raw").isNotNull(),
        F.transform(cells.split_cells(header_line), cells.header_name),
    )
    d = d.withColumn("header", header).drop("first_raw")
    d = d.withColumn("header_ok", _header_ok(F.col("export"), F.col("header")))
    newest_complete = Window.partitionBy("source_file").orderBy(
        F.col("complete").desc(), F.col("received_at").desc(), F.col("delivery_id").desc()
    )
    return d.withColumn(
        "is_current", F.col("complete") & (F.row_number().over(newest_complete) == 1)
    )


def validation_report(validated: DataFrame) -> DataFrame:
    """The published report columns of :func:`validate_landings`."""
    return validated.select(*REPORT_COLUMNS)


def quarantined_landings(validated: DataFrame) -> DataFrame:
    """Landings no later job may read, with the reason."""
    reason = F.when(~F.col("complete"), F.lit("incomplete")).when(
        ~F.col("header_ok"), F.lit("bad_header")
    )
    return validated.where(reason.isNotNull()).select(
        "delivery_id", "source_file", "export", reason.alias("reason")
    )


def current_per_file(validated: DataFrame) -> DataFrame:
    """One row per source file: its current landing, or none if no landing
    is complete. A later complete landing replaces earlier ones; an
    incomplete landing never replaces a complete one."""
    latest = F.struct("received_at", "delivery_id")
    out = validated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landings"),
        F.max_by("export", latest).alias("export"),
        F.max(F.when(F.col("is_current"), F.col("delivery_id"))).alias("delivery_id"),
        F.max(F.when(F.col("is_current"), F.col("received_at"))).alias("received_at"),
    )
    status = F.when(F.col("delivery_id").isNotNull(), F.lit("current")).otherwise(
        F.lit("no_complete_landing")
    )
    return out.withColumn("status", status).select(*CURRENT_COLUMNS)


def readable_landings(validated: DataFrame) -> DataFrame:
    """Current landings with a valid header: the only ones later jobs parse."""
    return validated.where(F.col("is_current") & F.col("header_ok")).select(
        "delivery_id", "source_file", "export", "encoding", "header"
    )
