"""The ingest job: landed files -> validated, parsed, conformed, published.

Each stage writes its output and the next stage reads the written table, so a
lost executor costs at most one stage and no long lineage is recomputed:

1. ``landings``: the validation report of every delivery (small), and
   ``quarantined_landings``: the landings no later stage reads, with why.
2. ``current_files``: the current landing of every source file (small).
3. ``parsed``: one row per data line of a readable landing of any layout,
   well formed or not (the cell count is kept to quarantine the rest),
   partitioned by layout; ``quarantined_lines`` lists the malformed ones.
4. ``conform_hotel`` / ``conform_international``: the facts with natural keys,
   partitioned by year.
5. The star schema: ``dim_date``, ``dim_region``, ``dim_market``,
   ``fact_hotel``, ``fact_international`` (also as comma-separated text).
6. ``rejected``: every data line that reaches no fact, with its reason.

All tables of one run go into a new version folder that is committed last. A
landing folder may lack line tables or the recode list; what is made from them
is then left out, and jobs that need it say which table is missing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.config import Params
from panelstat.operators import conform, landings, parse, star
from panelstat.session import apply_conf, work_dir
from panelstat.sources import sinks
from panelstat.sources.raw import LINE_TABLES, read_landing

EXPORTS = ("hotel", "arrivals", "spend")
# Tables of a landing folder, and those that each fact is made from.
TABLES = ("deliveries", *LINE_TABLES.values(), "region_map")
HOTEL = ("deliveries", "hotel_lines", "region_map")
INTERNATIONAL = ("deliveries", "arrival_lines", "spend_lines", "region_map")
PARSED_SCHEMA = (
    "source_file string, line_no int, region string, province string, metric string, residence string, "
    "data_type string, period string, value double, delivery_id bigint, value_cell string, cells int, "
    "header_cells int, freq string, date date, well_formed boolean, export string"
)
CONFORM_SCHEMAS = {
    "conform_hotel": "date date, region string, market string, travellers double, overnight_stays double, "
                     "year int",
    "conform_international": "date date, region string, tourists double, spend_meur double, "
                             "spend_per_tourist_eur double, spend_per_day_eur double, avg_stay_days double, "
                             "year int",
}
STAR_TABLES = ("dim_date", "dim_region", "dim_market", "fact_hotel", "fact_international")


@dataclass
class Warehouse:
    """Read access to one committed ingest version."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    # Landing checks
    def landings(self) -> DataFrame:
        return self.table("landings")

    def current_files(self) -> DataFrame:
        return self.table("current_files")

    # Parsed lines
    def all_parsed(self) -> DataFrame:
        """Every data line of every layout."""
        return self.spark.read.schema(PARSED_SCHEMA).parquet(f"{self.path}/parsed")

    def parsed(self, export: str) -> DataFrame:
        """Every data line of one layout (the table is partitioned by layout)."""
        rows = self.all_parsed().where(F.col("export") == export)
        return rows.select(*parse.OBSERVATION_COLUMNS[export], "delivery_id", "value_cell", "cells",
                           "header_cells", "well_formed")

    def observations(self, export: str) -> DataFrame:
        return self.parsed(export).where(F.col("well_formed")).drop("well_formed", "cells", "header_cells")

    def quarantined_lines(self, export: str) -> DataFrame:
        return parse.quarantined_lines(self.parsed(export), export)

    # Facts with natural keys, plus their ``year`` partition column (read
    # with declared schemas: a fact without rows has no files to infer from)
    def conform_hotel(self) -> DataFrame:
        return self.spark.read.schema(CONFORM_SCHEMAS["conform_hotel"]).parquet(f"{self.path}/conform_hotel")

    def conform_international(self) -> DataFrame:
        return self.spark.read.schema(CONFORM_SCHEMAS["conform_international"]).parquet(
            f"{self.path}/conform_international")

    # Star schema
    def hotel_view(self) -> DataFrame:
        return star.hotel_view(self.table("fact_hotel"), self.table("dim_date"),
                               self.table("dim_region"), self.table("dim_market"))

    def intl_view(self) -> DataFrame:
        return star.intl_view(self.table("fact_international"), self.table("dim_date"),
                              self.table("dim_region"))

    def star_counts(self) -> DataFrame:
        return sinks.committed_counts(self.spark, self.path)


def _with_year(df: DataFrame) -> DataFrame:
    """Add the ``year`` partition column and cluster rows by (year, region):
    each task writes a contiguous slice, so a year folder gets few files,
    while a large year is still spread over many tasks."""
    with_year = df.withColumn("year", F.year("date").cast("int"))
    return with_year.repartitionByRange("year", "region").sortWithinPartitions("year", "region", "date")


def ingest(spark: SparkSession, landing_dir: str, out_dir: str, params: Params = Params(),
           inputs: str | None = None, tables: tuple[str, ...] = TABLES) -> Warehouse:
    """Run the whole ingest over ``tables`` of ``landing_dir`` and publish a new version in
    ``out_dir``; returns the committed version. ``inputs`` (a signature of the
    landing zone) is recorded with the commit."""
    apply_conf(spark)
    landing = read_landing(spark, landing_dir, tuple(e for e in EXPORTS if LINE_TABLES[e] in tables),
                           "region_map" in tables)
    v = sinks.new_version(out_dir)
    wh = Warehouse(spark, v)

    sinks.write_table(landings.validate_landings(landing), f"{v}/landings")
    validated = wh.landings()
    readable = landings.readable_landings(validated)

    def write_parsed(export: str) -> None:
        # One write for each layout: a single one would sort all lines by layout first.
        lines = landing.lines[export].withColumn("export", F.lit(export))
        sinks.write_table(parse.parse_cells(parse.split_lines(lines, readable)).drop("export"), f"{v}/parsed/export={export}")

    sinks.run_together(
        spark,
        lambda: sinks.write_table(landings.current_per_file(validated), f"{v}/current_files"),
        lambda: sinks.write_table(landings.quarantined_landings(validated), f"{v}/quarantined_landings"),
        *[partial(write_parsed, export) for export in landing.lines],
    )
    malformed = wh.all_parsed().where(~F.col("well_formed")).select(*parse.QUARANTINE_COLUMNS)
    counts, _ = sinks.run_together(
        spark,
        lambda: _write_star(wh, landing.region_map, params, tables) if "region_map" in tables else {},
        lambda: sinks.write_table(malformed, f"{v}/quarantined_lines"),
    )
    sinks.commit(spark, v, counts, inputs)
    return wh


def _write_star(wh: Warehouse, region_map: DataFrame, params: Params, tables: tuple[str, ...]) -> dict[str, int]:
    """Write the facts, the star schema and the rejected lines; returns the row count of each star table."""
    v, spark, writes = wh.path, wh.spark, {}
    # The conformed facts are partitioned by year: reports filter on years,
    # and a year filter then reads only those folders.
    if set(HOTEL) <= set(tables):
        hotel = conform.conform_hotel(wh.observations("hotel"), region_map)
        writes["conform_hotel"] = lambda: sinks.write_table(_with_year(hotel), f"{v}/conform_hotel", partition_by=["year"])
    if set(INTERNATIONAL) <= set(tables):
        intl = conform.conform_international(wh.observations("arrivals"), wh.observations("spend"), region_map)
        writes["conform_international"] = lambda: sinks.write_table(_with_year(intl), f"{v}/conform_international", partition_by=["year"])
    sinks.run_together(
        spark, *writes.values(),
        lambda: sinks.write_table(star.build_dim_region(region_map, spark), f"{v}/dim_region"),
        lambda: sinks.write_table(star.build_dim_market(spark), f"{v}/dim_market"),
        lambda: sinks.write_table(parse.rejected_lines(wh.all_parsed(), region_map), f"{v}/rejected"),
    )
    facts = {"fact_hotel": (wh.conform_hotel, star.key_hotel), "fact_international": (wh.conform_international, star.key_international)}
    facts = {name: made for name, made in facts.items() if name.replace("fact", "conform") in writes}

    def write_fact(name: str) -> None:
        fact, keyed = facts[name]
        rows = keyed(fact(), wh.table("dim_region")).sortWithinPartitions("date_key", "region_key")
        sinks.write_table(rows, f"{v}/{name}")

    def copy(name: str) -> int:
        sinks.write_table(wh.table(name), f"{v}/csv/{name}", fmt="csv")
        return wh.table(name).count()

    written = [*facts, "dim_region", "dim_market"]
    if facts:
        written.append("dim_date")
        dates = star.build_dim_date([fact() for fact, _ in facts.values()], params)
        sinks.run_together(spark, lambda: sinks.write_table(dates, f"{v}/dim_date"), *[partial(write_fact, name) for name in facts])
    counts = dict(zip(written, sinks.run_together(spark, *[partial(copy, name) for name in written])))
    return {name: counts[name] for name in STAR_TABLES if name in counts}


# Warehouses built in this session, by landing folder and input fingerprint.
_BUILT: dict[tuple[str, str], str] = {}


# Files of the landing tables, as single files or as folders of part files.
_LANDING_FILES = r"/(deliveries|hotel_lines|arrival_lines|spend_lines|region_map)[^/]*\.parquet(/[^/]*)?$"


# Counts up whenever a change of the rules makes earlier results wrong.
RULES_VERSION = 2
# Session setting that lets a session take over results that another one built.
REUSE_SETTING = "panelstat.reuseResults"


def _inspect(spark: SparkSession, landing_dir: str, params: Params) -> tuple[str, tuple[str, ...]]:
    """The signature (see ``fingerprint``) and the tables of a landing folder."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .where(F.col("path").rlike(_LANDING_FILES))
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("files"),
             F.collect_set(F.regexp_extract("path", _LANDING_FILES, 1)).alias("tables"))
        .first()
    )
    used = (params.disruption_start, params.disruption_end)
    parts = [landing_dir.rstrip("/"), str(files.n), str(files.files), repr(used), str(RULES_VERSION)]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16], tuple(t for t in TABLES if t in files.tables)


def fingerprint(spark: SparkSession, landing_dir: str, params: Params = Params()) -> str:
    """A signature of path, size and modification time of every landing file,
    of the parameters that the tables depend on and of the rules. One job over file metadata; no data is
    read. A rewrite that keeps a file's size and time goes unnoticed."""
    return _inspect(spark, landing_dir, params)[0]


def warehouse_for(spark: SparkSession, landing_dir: str, params: Params = Params(),
                  needed: tuple[str, ...] = TABLES) -> Warehouse:
    """The published warehouse of ``landing_dir`` in this session's shared
    work folder, built on first use and rebuilt when the landing zone or the
    parameters change. The folder must hold the tables ``needed``."""
    signature, tables = _inspect(spark, landing_dir, params)
    missing = [name for name in needed if name not in tables]
    if missing:
        raise FileNotFoundError(f"{landing_dir} lacks {', '.join(missing)}")
    key = (landing_dir.rstrip("/"), signature)
    path = _BUILT.get(key)
    if path is None:
        digest = hashlib.sha1(key[0].encode()).hexdigest()[:12]
        out = f"{work_dir(spark)}/warehouse/{digest}"
        reuse = spark.conf.get(REUSE_SETTING, "false") == "true"
        latest = sinks.latest_version(spark, out) if reuse else None
        if latest is not None and sinks.committed_inputs(spark, latest) == signature:
            path = latest
        else:
            path = ingest(spark, landing_dir, out, params, signature, tables).path
        _BUILT[key] = path
    return Warehouse(spark, path)


STAR_SCHEMAS = {
    "dim_date": "date date, date_key int, year int, month int, quarter int, month_name string, "
                "season string, is_covid_period boolean",
    "dim_region": "region_key int, region string, is_island boolean",
    "dim_market": "market_key int, market string",
    "fact_hotel": "date_key int, region_key int, market_key int, travellers double, overnight_stays double",
    "fact_international": "date_key int, region_key int, tourists double, spend_meur double, "
                          "spend_per_tourist_eur double, spend_per_day_eur double, avg_stay_days double",
}


def load_star(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five star tables of the newest committed version in ``out_dir``,
    read from Parquet or from their comma-separated copies with declared
    schemas (no inference)."""
    version = sinks.latest_version(spark, out_dir)
    if version is None:
        raise FileNotFoundError(f"no committed star schema in {out_dir}")
    if fmt == "csv":
        return {name: spark.read.schema(STAR_SCHEMAS[name]).option("header", True).csv(f"{version}/csv/{name}")
                for name in STAR_TABLES}
    return {name: spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{version}/{name}") for name in STAR_TABLES}
