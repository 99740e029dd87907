"""Every version of every monthly figure, with the time for which it was valid.

A landing holds from its arrival until the next complete landing of its file. A fact
row can only change when a landing with lines of its month and region comes or goes, so
the facts are worked out anew for those times and rows alone, each from the lines that
held then, by the same rules as the current facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstat.config import HOTEL_BLANK_REGION_LABEL, HOTEL_METRICS, INTERNATIONAL
from panelstat.operators import conform, landings, parse
from panelstat.plans.revisions import TOLERANCE
from panelstat.plans.warehouse import Warehouse
from panelstat.session import work_dir
from panelstat.sources.raw import Landing

SERIES = ["measure", "region", "market", "date"]
HISTORY_COLUMNS = [*SERIES, "valid_from", "valid_to", "value"]
HOTEL_MEASURES, INTL_MEASURES = conform.HOTEL_FACT_COLUMNS[3:], conform.INTL_FACT_COLUMNS[2:]


def _all_lines(wh: Warehouse, landing: Landing) -> DataFrame:
    """The monthly lines of every complete landing, with the time for which it held. Lines of
    current landings are there already; only those of replaced landings are parsed."""
    of_file = Window.partitionBy("source_file").orderBy("received_at", "delivery_id")
    held = wh.landings().where("complete").withColumn("held_until", F.lead("received_at").over(of_file))
    replaced = landings.readable_landings(held.where("not is_current").withColumn("is_current", F.lit(True)))
    # Kept before the filter below, which Spark would else move under the parsing, once with
    # the whole text of every nested rule for each use of a column: too much for its planner.
    anew = parse.parse_cells(parse.split_lines(landing.all_lines(), replaced)).checkpoint()
    lines = wh.all_parsed().unionByName(anew).where("well_formed and freq = 'month' and date is not null and province is null")
    times = held.select("delivery_id", F.col("received_at").alias("held_from"), "held_until")
    return lines.drop("source_file", "line_no", "value_cell").join(times, "delivery_id").where("held_until is null or held_until > held_from")


def _long(fact: DataFrame, measures: list[str]) -> DataFrame:
    return fact.unpivot(["as_of", "region", "market", "date"], measures, "measure", "value")


def fact_history(wh: Warehouse, landing: Landing) -> DataFrame:
    """One row for each figure and unbroken span of time in which it keeps its value; ``valid_to``
    is NULL while it lasts."""
    work_dir(wh.spark)
    hotel = F.col("export") == "hotel"
    label = F.when(hotel, F.coalesce("region", F.lit(HOTEL_BLANK_REGION_LABEL))).otherwise(F.col("region"))
    recode = landing.region_map.select(F.col("label").alias("_label"), F.col("region").alias("_published"))
    lines = _all_lines(wh, landing).withColumn("_label", label).join(recode, "_label").withColumn("_hotel", hotel).drop("_label").checkpoint()

    cell = ["_hotel", "_published", "date"]
    times = lines.select(*cell, F.explode(F.array("held_from", "held_until")).alias("as_of")).where("as_of is not null").distinct()
    times = times.withColumn("until", F.lead("as_of").over(Window.partitionBy(*cell).orderBy("as_of"))).checkpoint()
    held = lines.join(times.drop("until"), cell).where("as_of >= held_from and (held_until is null or as_of < held_until)")
    of = lambda export: held.where(F.col("export") == export)
    by = ("as_of",)
    figures = _long(conform.conform_hotel(of("hotel"), landing.region_map, by), HOTEL_MEASURES).unionByName(
        _long(conform.conform_international(of("arrivals"), of("spend"), landing.region_map, by).withColumn("market", F.lit(INTERNATIONAL)), INTL_MEASURES))

    spans = figures.withColumn("_hotel", F.col("measure").isin(HOTEL_MEASURES)).join(
        times.withColumnRenamed("_published", "region"), ["_hotel", "region", "date", "as_of"])
    order = Window.partitionBy(*SERIES).orderBy("as_of")
    before = lambda name: F.lag(name).over(order)
    changed = F.coalesce(before("until") != F.col("as_of"), F.lit(True)) | _differ(before("value"), F.col("value"))
    spans = spans.withColumn("_new", changed.cast("int")).withColumn("_span", F.sum("_new").over(order))
    found = spans.groupBy(*SERIES, "_span").agg(
        F.min("as_of").alias("valid_from"), F.max_by("until", "as_of").alias("valid_to"), F.max_by("value", "as_of").alias("value"))
    return found.select(HISTORY_COLUMNS)


def _differ(a: Column, b: Column) -> Column:
    far = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | F.coalesce(far, F.lit(False))


def facts_as_of(history: DataFrame, time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The hotel and the international fact as they stood at ``time``."""
    then = F.lit(time).cast("timestamp_ntz")
    rows = history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))

    def fact(keys: list[str], measures: list[str]) -> DataFrame:
        values = [F.max(F.when(F.col("measure") == name, F.col("value"))).alias(name) for name in measures]
        return rows.where(F.col("measure").isin(measures)).groupBy(*keys).agg(*values)

    return fact(conform.HOTEL_FACT_COLUMNS[:3], HOTEL_MEASURES), fact(conform.INTL_FACT_COLUMNS[:2], INTL_MEASURES)
