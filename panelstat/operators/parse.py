"""Parse landed export lines into typed observation rows.

Columns are found by header name per landing, so files with reordered or extra
columns parse alike. The per-landing lookup (column positions) is one small row
per file; Spark broadcasts it or joins by shuffle, by its measured size. The cells
that are needed are picked first. Few lines are landed more than once: only those that
may have copies are moved between tasks to remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstat.config import (
    BASE_DATA_TYPE,
    EXPORT_COLUMNS,
    HOTEL_BLANK_REGION_LABEL,
    HOTEL_METRICS,
    SPEND_METRICS,
)
from panelstat.functions import cells
from panelstat.operators.conform import market_of

# Observation columns per export layout (the published schema).
OBSERVATION_COLUMNS = {
    "hotel": ["source_file", "line_no", "region", "province", "metric", "residence",
              "period", "freq", "date", "value"],
    "arrivals": ["source_file", "line_no", "region", "data_type", "period", "freq", "date", "value"],
    "spend": ["source_file", "line_no", "region", "data_type", "metric", "period", "freq",
              "date", "value"],
}
QUARANTINE_COLUMNS = ["source_file", "line_no", "export", "cells", "header_cells"]


# Every column any layout has; a layout without one gets NULL cells there.
PARSED_KEYS = ["region", "province", "metric", "residence", "data_type", "period", "value"]
# Repeated lines are marked in a table of this many 64-bit words, by a hash of their landing and place.
MARK_WORDS = 2**18


def _positions(readable: DataFrame) -> DataFrame:
    """Per readable landing: the 1-based position of each layout column in
    its header (NULL where its layout lacks the column)."""
    def position(key: str) -> F.Column:
        expr = F.lit(None).cast("int")
        for export, cols in EXPORT_COLUMNS.items():
            if key in cols:
                expr = F.when(F.col("export") == export,
                              F.array_position("header", cols[key]).cast("int")).otherwise(expr)
        return expr.alias(f"pos_{key}")

    return readable.select(
        "delivery_id", "export", "source_file", "encoding",
        F.size("header").alias("header_cells"), *[position(k) for k in PARSED_KEYS],
    )


def _mark_repeated(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_repeated``: true for every line that was landed more than once and
    for the few others whose run of lines has the same hash. The table of marks has a fixed
    size, so it is sent to all tasks however many lines there are."""
    run, bit = ["delivery_id", "export", "_run"], cells.line_bit(F.col("line_no"))
    lines = lines.withColumn("_run", cells.line_word(F.col("line_no")))
    seen = lines.groupBy(*run).agg(F.count(F.lit(1)).alias("rows"), F.bit_or(bit).alias("any"), F.bit_xor(bit).alias("odd"))
    # Lines seen twice have no odd bit; where a line was seen more often, the whole run is marked.
    twice = F.col("any").bitwiseAND(F.bitwise_not("odd"))
    often = F.col("rows") > F.bit_count("odd") + 2 * F.bit_count(twice)
    slot = F.pmod(F.xxhash64(*run), F.lit(MARK_WORDS)).alias("_slot")
    marks = seen.where(F.col("rows") > F.bit_count("any")).select(slot, F.when(often, F.col("any")).otherwise(twice).alias("mark"))
    marks = marks.groupBy("_slot").agg(F.bit_or("mark").alias("_marks"))
    hit = F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))
    return lines.withColumn("_slot", slot).join(F.broadcast(marks), "_slot", "left").withColumn("_repeated", hit)


def split_lines(lines: DataFrame, readable: DataFrame) -> DataFrame:
    """Data lines of the readable landings, one row per (delivery, line),
    decoded and split into unquoted cells.

    ``lines`` carries an ``export`` column (see ``Landing.all_lines``); a
    landing reads only the lines of the table its export names. Columns:
    ``export, source_file, delivery_id, line_no, cells, header_cells`` and one
    ``cell_<key>`` per layout column (unquoted, not yet stripped).
    """
    landed = lines.where(F.col("line_no") > 1).join(_positions(readable).distinct(), ["delivery_id", "export"])
    known = ["export", "source_file", "delivery_id", "line_no", "cells", "header_cells"]
    marked = _mark_repeated(landed)

    def picked(rows: DataFrame) -> DataFrame:
        split = rows.withColumn("cell_list", cells.split_cells(cells.decode_line(F.col("raw"), F.col("line_no"), F.col("encoding"))))
        found = [F.try_element_at("cell_list", F.col(f"pos_{key}")).alias(f"cell_{key}") for key in PARSED_KEYS]
        return split.withColumn("cells", F.size("cell_list")).select(*known, *found)

    # Copies of a line have the same cells.
    unique = picked(marked.where(~F.col("_repeated"))).unionByName(picked(marked.where("_repeated")).distinct())
    return unique.select(*known, *[cells.unquote(F.col(f"cell_{key}")).alias(f"cell_{key}") for key in PARSED_KEYS])


def parse_cells(split: DataFrame) -> DataFrame:
    """Typed columns for every data line of every layout, with ``well_formed``
    telling whether its cell count equals the header's (only those lines are
    observations). Columns a layout lacks are NULL.

    Also keeps ``delivery_id``, the cell counts and the unquoted, unstripped
    value cell ``value_cell`` for the value catalogue.
    """
    labels = {key: cells.clean_label(F.col(f"cell_{key}"))
              for key in ("province", "metric", "residence", "data_type", "period")}
    labelled = split.select(
        "export", "source_file", "line_no",
        cells.strip_region_code(cells.clean_label(F.col("cell_region"))).alias("region"),
        *[expr.alias(key) for key, expr in labels.items()],
        cells.parse_number(F.col("cell_value")).alias("value"),
        "delivery_id", F.col("cell_value").alias("value_cell"), "cells", "header_cells",
    )
    # The frequency is matched once and reused for the date.
    typed = labelled.withColumn("freq", cells.period_freq(F.col("period")))
    typed = typed.withColumn("date", cells.period_date(F.col("period"), F.col("freq")))
    return typed.withColumn("well_formed", F.col("cells") == F.col("header_cells"))


def quarantined_lines(parsed: DataFrame, export: str) -> DataFrame:
    """Lines whose cell count differs from their header's, with file and line."""
    return parsed.where(~F.col("well_formed")).select(
        "source_file", "line_no", F.lit(export).alias("export"), "cells", "header_cells"
    )


def number_catalogue(obs: list[DataFrame]) -> DataFrame:
    """Distinct value-cell texts with their number, status and line count."""
    cellsets = None
    for df in obs:
        part = df.select(F.col("value_cell").alias("cell"))
        cellsets = part if cellsets is None else cellsets.unionByName(part)
    grouped = cellsets.groupBy("cell").agg(F.count(F.lit(1)).alias("lines"))
    return grouped.select(
        "cell",
        cells.parse_number(F.col("cell")).alias("value"),
        cells.number_status(F.col("cell")).alias("status"),
        "lines",
    )


def period_catalogue(obs: list[DataFrame]) -> DataFrame:
    """Distinct stripped period codes with frequency, start date and line count."""
    periods = None
    for df in obs:
        part = df.select("period")
        periods = part if periods is None else periods.unionByName(part)
    grouped = periods.groupBy("period").agg(F.count(F.lit(1)).alias("lines"))
    return grouped.select(
        "period",
        cells.period_freq(F.col("period")).alias("freq"),
        cells.period_date(F.col("period")).alias("date"),
        "lines",
    )


def rejected_lines(parsed: DataFrame, region_map: DataFrame) -> DataFrame:
    """Every data line of the readable landings that reaches no fact, with the
    first reason that applies. Only lines that nothing else rejects first are
    compared with the recode list, so the many province lines of a large region
    never take part in that join."""
    export, hotel = F.col("export"), F.col("export") == "hotel"
    monthly = F.coalesce(F.col("freq") == "month", F.lit(False)) & F.col("date").isNotNull()
    base = F.coalesce(F.col("data_type") == BASE_DATA_TYPE, F.lit(False))
    early = (
        F.when(~F.col("well_formed"), F.lit("cell_count"))
        .when(hotel & F.col("province").isNotNull(), F.lit("province"))
        .when(~hotel & ~base, F.lit("not_base_data"))
        .when(~monthly, F.lit("not_monthly"))
    )
    known = (
        F.when(hotel, F.col("metric").isin(list(HOTEL_METRICS)) & market_of(F.col("residence")).isNotNull())
        .when(export == "spend", F.col("metric").isin(list(SPEND_METRICS)))
        .otherwise(True)
    )
    label = F.when(hotel, F.coalesce("region", F.lit(HOTEL_BLANK_REGION_LABEL))).otherwise(F.col("region"))
    lines = parsed.select("source_file", "line_no", "export", early.alias("reason"), label.alias("label"),
                          F.coalesce(known, F.lit(False)).alias("known"))
    listed = region_map.select("label", F.lit(True).alias("listed")).distinct()
    late = F.when(F.col("listed").isNull(), F.lit("unlisted_region")).when(~F.col("known"), F.lit("unknown_category"))
    rest = lines.where(F.col("reason").isNull()).join(listed, "label", "left").withColumn("reason", late)
    columns = ["source_file", "line_no", "export", "reason"]
    return lines.select(*columns).unionByName(rest.select(*columns)).where(F.col("reason").isNotNull())
