"""Continuous ingest of landings with Structured Streaming.

The manifest and the three line tables are read as one stream (a union of
file streams). Each micro-batch, in ``foreachBatch``:

1. stages its manifest rows and lines, written under the batch id, so a
   replayed batch rewrites exactly the same folders (idempotent);
2. finds the source files the batch touches (its manifest rows, or lines of
   landings already in the manifest) and re-validates all landings of those
   files from the staged state, which handles late, repeated and out-of-order
   arrivals: currency is always decided by ``received_at`` over all landings;
3. appends, versioned by batch id, the new validation rows of those landings,
   the observations of each touched hotel file (possibly none), the hotel
   fact cells that changed, and the keys of the earlier cells they replace.

Readers take the latest version per file, so a later landing replaces a
file's earlier rows as a whole (upsert by source file), and leave out the fact
cells that a later batch replaced; as long as few are replaced, cells are read
without moving them between tasks. A batch compares its rows only with earlier
ones of the same regions and months. Progress lives in the stream checkpoint:
after a stop, the stream resumes from the first uncommitted batch and replays
it idempotently.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstat.config import HOTEL_BLANK_REGION_LABEL
from panelstat.operators import conform, landings, parse, star
from panelstat.session import apply_conf
from panelstat.sources.sinks import missing_path
from panelstat.sources.raw import (
    DELIVERIES_SCHEMA,
    LINE_TABLES,
    LINES_SCHEMA,
    REGION_MAP_SCHEMA,
    Landing,
    table_glob,
)

# Staged lines carry one of this many numbers, by landing; a batch skips the parts
# of files that hold none of the landings it touches.
LINE_BUCKETS = 64
# Files of each landing table that one batch takes in at most.
FILES_PER_BATCH = 256


def line_bucket(delivery_id: Column) -> Column:
    return F.pmod(F.xxhash64(delivery_id), F.lit(LINE_BUCKETS)).cast("int")


def landing_events(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The manifest and all landed lines as one stream of events."""
    def stream(name, schema):
        # New landings arrive as further files or folders named after their table.
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(f"{landing_dir.rstrip('/')}/{table_glob(name)}")

    manifest = stream("deliveries", DELIVERIES_SCHEMA).select(
        F.lit("delivery").alias("kind"), "delivery_id", F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("binary").alias("raw"), "export", "source_file", "received_at",
        "declared_encoding", "line_count",
    )
    out = manifest
    for export, table in LINE_TABLES.items():
        lines = stream(table, LINES_SCHEMA).select(
            F.lit("line").alias("kind"), "delivery_id", "line_no", "raw", F.lit(export).alias("export"),
            F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
            F.lit(None).cast("string").alias("declared_encoding"), F.lit(None).cast("int").alias("line_count"),
        )
        out = out.unionByName(lines)
    return out


class LandingState:
    """Tables kept below ``state_dir`` by the stream, and their current views."""

    def __init__(self, spark: SparkSession, state_dir: str, region_map: DataFrame):
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.region_map = region_map

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.dir}/{name}")
        except AnalysisException as error:
            if not missing_path(error):
                raise
            # Known to be empty before it runs, so joins with it cost nothing.
            return self.spark.createDataFrame([], schema).where(F.lit(False))

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.dir}/{name}/batch_id={batch_id}")

    # Staged inputs
    def manifest(self) -> DataFrame:
        df = self._read("manifest", _MANIFEST_SCHEMA)
        return df.dropDuplicates(["delivery_id"]).drop("batch_id")

    def lines(self) -> DataFrame:
        return self._read("lines", "delivery_id bigint, line_no int, raw binary, export string, batch_id bigint, bucket int")

    # Versioned outputs: the newest version per key is current.
    def validation(self) -> DataFrame:
        log = self._read("validation", "delivery_id bigint, source_file string, export string, "
                                       "landed_lines bigint, repeated_lines bigint, complete boolean, "
                                       "encoding string, header_ok boolean, is_current boolean, batch_id bigint")
        newest = F.row_number().over(Window.partitionBy("delivery_id").orderBy(F.col("batch_id").desc()))
        return log.withColumn("_n", newest).where(F.col("_n") == 1).drop("_n", "batch_id")

    def observations(self, before: int | None = None) -> DataFrame:
        """Current observations, or those that held before the batch ``before``."""
        versions = _older(self._read("file_versions", "source_file string, batch_id bigint"), before)
        latest = versions.groupBy("source_file").agg(F.max("batch_id").alias("batch_id"))
        rows = _older(self._read("observations", _OBS_SCHEMA + ", batch_id bigint"), before)
        return rows.join(latest, ["source_file", "batch_id"]).drop("batch_id")

    def _cells(self, before: int | None = None) -> DataFrame:
        """Current cells of the hotel fact with the batch that wrote them."""
        log = self._read("fact_hotel", "date_key int, region_key int, market_key int, travellers double, "
                                       "overnight_stays double, batch_id bigint")
        replaced = _older(self._read("replaced_cells", "date_key int, region_key int, market_key int, "
                                                       "written_by bigint, batch_id bigint"), before)
        replaced = replaced.select(*_CELL_KEY, F.col("written_by").alias("batch_id"))
        return _older(log, before).join(replaced, [*_CELL_KEY, "batch_id"], "left_anti")

    def fact_hotel(self) -> DataFrame:
        """Current cells of the hotel fact."""
        return self._cells().select(*star.FACT_HOTEL_COLUMNS)

    def dim_date(self) -> DataFrame:
        """Calendar rows of every month the hotel fact has received; each
        batch adds the months its new cells bring."""
        months = self._read("dim_date", "date date, batch_id bigint").select("date").distinct()
        return star.build_dim_date([months])

    # One micro-batch
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        apply_conf(self.spark)
        # Earlier state is read from earlier batches only: a batch that is replayed
        # after a stop must not take what it wrote before the stop for the state it
        # starts from.
        held, cells = self.observations(batch_id), self._cells(batch_id)
        new_manifest = batch.where(F.col("kind") == "delivery").select(
            *[c.name for c in DELIVERIES_SCHEMA.fields], F.lit(batch_id).alias("batch_id"))
        self._write(new_manifest, "manifest", batch_id)
        new_lines = batch.where(F.col("kind") == "line").select(
            "delivery_id", "line_no", "raw", "export", line_bucket(F.col("delivery_id")).alias("bucket"))
        # Every copy is kept: repeats are counted by the validation and
        # removed by the parser; a replayed batch overwrites its own folder.
        # Lines stay in the order they landed in, so they are neither moved nor sorted.
        self._write(new_lines, "lines", batch_id)

        manifest = self.manifest()
        new = F.col("batch_id") == batch_id
        touched_ids = self._read("manifest", _MANIFEST_SCHEMA).where(new).select("delivery_id").unionByName(
            self.lines().where(new).select("delivery_id")).distinct()
        touched_files = manifest.join(touched_ids, "delivery_id", "left_semi").select("source_file").distinct()
        affected = manifest.join(touched_files, "source_file", "left_semi").persist()
        ids = affected.select("delivery_id")
        buckets = [r.b for r in ids.select(line_bucket(F.col("delivery_id")).alias("b")).distinct().collect()]
        staged = self.lines().where(F.col("bucket").isin(buckets)).join(
            ids, "delivery_id", "left_semi").drop("batch_id", "bucket")
        lines = {e: staged.where(F.col("export") == e).drop("export") for e in LINE_TABLES}
        validated = landings.validate_landings(Landing(affected, lines, self.region_map)).persist()

        self._write(landings.validation_report(validated).withColumn("batch_id", F.lit(batch_id)), "validation", batch_id)

        # Observations of every touched hotel file, replacing its earlier rows.
        readable = landings.readable_landings(validated)
        hotel_files = affected.where(F.col("export") == "hotel").select("source_file").distinct()
        # Cells that the files' earlier rows touch.
        self._write(held.join(hotel_files, "source_file", "left_semi").select("date", "region").distinct().withColumn(
            "batch_id", F.lit(batch_id)), "touched_cells", batch_id)
        hotel_lines = staged.where(F.col("export") == "hotel")
        split = parse.split_lines(hotel_lines, readable.where(F.col("export") == "hotel"))
        obs = parse.parse_cells(split).where(F.col("well_formed")).select(
            *parse.OBSERVATION_COLUMNS["hotel"])
        self._write(obs.withColumn("batch_id", F.lit(batch_id)), "observations", batch_id)
        self._write(hotel_files.withColumn("batch_id", F.lit(batch_id)), "file_versions", batch_id)

        self._refresh_cells(held, hotel_files, cells, batch_id)
        validated.unpersist()
        affected.unpersist()

    def _refresh_cells(self, held: DataFrame, files: DataFrame, current: DataFrame, batch_id: int) -> None:
        """Write anew the fact cells touched by the old or the new rows of this batch's ``files``.

        ``held`` are all observations before the batch, ``current`` the cells before it.
        """
        # A blank hotel region is the national total: compare on its label.
        label = F.coalesce(F.col("region"), F.lit(HOTEL_BLANK_REGION_LABEL)).alias("label")
        new = self.spark.read.schema(_OBS_SCHEMA).parquet(f"{self.dir}/observations/batch_id={batch_id}")
        old = self.spark.read.parquet(f"{self.dir}/touched_cells/batch_id={batch_id}")
        changed = old.select("date", label).unionByName(new.select("date", label))
        dim_region = star.build_dim_region(self.region_map, self.spark)

        # Only regions that earlier batches hold too, under any label, have rows to compare. This
        # list is written first: Spark then knows its size and sends a short one to all tasks,
        # so that the growing tables of earlier rows and cells stay where they are.
        regions = self.region_map.join(dim_region, "region").select("label", "region_key").distinct()
        months = changed.groupBy("label").agg(F.min("date").alias("first"), F.max("date").alias("last"))
        months = months.join(regions, "label").groupBy("region_key").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        known = held.select(label).distinct().join(regions, "label").select("region_key")
        self._write(months.join(known, "region_key", "left_semi").join(regions, "region_key"), "shared_regions", batch_id)
        shared = self.spark.read.parquet(f"{self.dir}/shared_regions/batch_id={batch_id}")
        touched = changed.join(shared, "label").select("date", "region_key").distinct()

        # The new rows all lie in touched cells; of the other files, those rows count that
        # share a cell with them, under any label of its region.
        others = held.join(files, "source_file", "left_anti").withColumn("_label", label).join(
            shared, (F.col("_label") == F.col("label")) & F.col("date").between(F.col("first"), F.col("last")), "left_semi")
        labels = touched.join(shared, "region_key").select("date", F.col("label").alias("_label"))
        hotel = conform.conform_hotel(
            new.unionByName(others.join(labels, ["date", "_label"], "left_semi").drop("_label")), self.region_map)
        self._write(star.key_hotel(hotel, dim_region), "fact_hotel", batch_id)

        # Earlier cells give way to the new ones, or to none where no row is left.
        near = shared.select(F.col("region_key").alias("_region"), star.date_key(F.col("first")).alias("_first"),
                             star.date_key(F.col("last")).alias("_last"))
        replaced = current.join(
            near, (F.col("region_key") == F.col("_region")) & F.col("date_key").between(F.col("_first"), F.col("_last")), "left_semi"
        ).join(touched.select(star.date_key(F.col("date")).alias("date_key"), "region_key"), ["date_key", "region_key"], "left_semi")
        self._write(replaced.select(*_CELL_KEY, F.col("batch_id").alias("written_by")), "replaced_cells", batch_id)

        # Keep the calendar in step with the months the new cells bring.
        month = F.col("date_key")
        months = self.spark.read.parquet(f"{self.dir}/fact_hotel/batch_id={batch_id}").select(
            F.make_date((month / 100).cast("int"), month % 100, F.lit(1)).alias("date"))
        self._write(months.distinct().withColumn("batch_id", F.lit(batch_id)), "dim_date", batch_id)


def _older(log: DataFrame, batch_id: int | None) -> DataFrame:
    return log if batch_id is None else log.where(F.col("batch_id") < batch_id)


_CELL_KEY = ["date_key", "region_key", "market_key"]
_MANIFEST_SCHEMA = ("delivery_id bigint, source_file string, export string, received_at timestamp_ntz, "
                    "declared_encoding string, line_count int, batch_id bigint")
_OBS_SCHEMA = ("source_file string, line_no int, region string, province string, metric string, "
               "residence string, period string, freq string, date date, value double")


def run_landing_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = FILES_PER_BATCH) -> LandingState:
    """Process every landing available now, then stop; returns the state.

    Calling it again with the same folders resumes from the checkpoint.
    """
    region_map = spark.read.schema(REGION_MAP_SCHEMA).parquet(f"{landing_dir.rstrip('/')}/{table_glob('region_map')}")
    state = LandingState(spark, state_dir, region_map)
    query = (
        landing_events(spark, landing_dir, files_per_trigger).writeStream
        .foreachBatch(state.apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state
