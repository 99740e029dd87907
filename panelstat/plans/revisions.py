"""Revisions of published figures: what a month first said and what it says now.

Most files are delivered once, so both readings share their parsed lines. Only
the first deliveries of files that were delivered again are parsed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstat.config import HOTEL_METRICS, INTERNATIONAL
from panelstat.functions.numeric import growth_pct
from panelstat.operators import conform, landings, parse
from panelstat.plans.warehouse import Warehouse
from panelstat.session import work_dir
from panelstat.sources.raw import Landing

# Relative difference from which two figures count as different.
TOLERANCE = 1e-9


def _first_lines(wh: Warehouse, landing: Landing) -> DataFrame:
    """The parsed data lines of the first complete landing of every file."""
    oldest = Window.partitionBy("source_file").orderBy("received_at", "delivery_id")
    first = wh.landings().where(F.col("complete")).withColumn("_nth", F.row_number().over(oldest)).where("_nth = 1")
    unchanged = wh.all_parsed().join(first.where(F.col("is_current")).select("delivery_id"), "delivery_id", "left_semi")
    replaced = first.where(~F.col("is_current")).withColumn("is_current", F.lit(True))
    parsed_anew = parse.parse_cells(parse.split_lines(landing.all_lines(), landings.readable_landings(replaced)))
    return unchanged.unionByName(parsed_anew).where(F.col("well_formed"))


def _figures(hotel: DataFrame, intl: DataFrame, into: str) -> DataFrame:
    """Both facts as one figure a row."""
    measures = conform.INTL_FACT_COLUMNS[2:]
    long = hotel.unpivot(["region", "market", "date"], list(HOTEL_METRICS.values()), "measure", into)
    return long.unionByName(intl.withColumn("market", F.lit(INTERNATIONAL)).unpivot(["region", "market", "date"], measures, "measure", into))


def fact_revisions(wh: Warehouse, landing: Landing) -> DataFrame:
    """Every published monthly figure that differs between the first delivery of its files
    and their current one, with the change in percent."""
    work_dir(wh.spark)
    lines = _first_lines(wh, landing).checkpoint()
    of = lambda export: lines.where(F.col("export") == export)
    first = _figures(conform.conform_hotel(of("hotel"), landing.region_map),
                     conform.conform_international(of("arrivals"), of("spend"), landing.region_map), "first_value")
    current = _figures(wh.conform_hotel(), wh.conform_international(), "current_value")
    a, b = F.col("first_value"), F.col("current_value")
    differ = a.isNull() != b.isNull()
    differ |= F.coalesce(F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    keys = ["measure", "region", "market", "date"]
    return first.join(current, keys, "full").where(differ).select(*keys, a, b, growth_pct(b, a).alias("change_pct"))
