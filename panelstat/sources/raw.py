"""Readers for the landing zone: the delivery manifest, landed lines, recodes.

Schemas are declared, never inferred, so a scan reads only the columns a job
asks for and filters reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("export", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("declared_encoding", T.StringType()),
    T.StructField("line_count", T.IntegerType()),
])
LINES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("raw", T.BinaryType()),
])
REGION_MAP_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("is_island", T.BooleanType()),
])

# Which line table holds the lines of each export layout.
LINE_TABLES = {
    "hotel": "hotel_lines",
    "arrivals": "arrival_lines",
    "spend": "spend_lines",
}


def table_glob(name: str) -> str:
    """File names of a landing table: ``<name>.parquet`` plus any later
    arrivals written as ``<name>-<part>.parquet`` (files or folders)."""
    return f"{name}{{.parquet,-*.parquet}}"


def _read(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{table_glob(name)}")


@dataclass(frozen=True)
class Landing:
    """The raw inputs of one landing zone: deliveries of the layouts whose lines are there."""

    deliveries: DataFrame
    lines: dict[str, DataFrame]
    region_map: DataFrame | None

    def all_lines(self) -> DataFrame:
        """Every landed line of every export, tagged with the export name."""
        out = None
        for export, df in self.lines.items():
            tagged = df.withColumn("export", F.lit(export))
            out = tagged if out is None else out.unionByName(tagged)
        return out


def read_landing(spark: SparkSession, base: str, exports: tuple[str, ...] = tuple(LINE_TABLES), recodes: bool = True) -> Landing:
    """Read the manifest, the line tables of ``exports`` and, with ``recodes``, the recode list."""
    deliveries = _read(spark, base, "deliveries", DELIVERIES_SCHEMA)
    if len(exports) < len(LINE_TABLES):
        deliveries = deliveries.where(F.col("export").isin(list(exports)))
    return Landing(
        deliveries=deliveries,
        lines={e: _read(spark, base, LINE_TABLES[e], LINES_SCHEMA) for e in exports},
        region_map=_read(spark, base, "region_map", REGION_MAP_SCHEMA) if recodes else None,
    )


def read_region_map(spark: SparkSession, base: str) -> DataFrame:
    """The recode list of published regions."""
    return _read(spark, base, "region_map", REGION_MAP_SCHEMA)
