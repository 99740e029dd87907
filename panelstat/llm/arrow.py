"""Adding columns that numpy code computes, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Session setting for the rows of an Arrow batch, and how many whole texts make one at most.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def limit_batches(df: DataFrame) -> None:
    """Limit the session's Arrow batches to ``BATCH_ROWS`` rows, so that long texts fit into a task's memory."""
    settings = df.sparkSession.conf
    if not 0 < int(settings.get(BATCH_SETTING)) <= BATCH_ROWS:
        settings.set(BATCH_SETTING, BATCH_ROWS)


def add_columns(
    df: DataFrame,
    compute: Callable[..., list[pa.Array]],
    added: str,
    inputs: list,
    keep: list[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` (all by default) of every row, and the columns ``added``
    (a schema string) that ``compute`` returns for the Arrow arrays of ``inputs``.

    Rows are neither moved nor counted. An input column that has the name of an
    added one is replaced by it, whatever its type.
    """
    limit_batches(df)
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    named = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    place = {c: f"c{i}" for i, c in enumerate(df.columns)}
    asked = [F.col(place[c]) if isinstance(c, str) else c for c in inputs]
    body = named.select(*[F.col(place[c]).alias(f"k{i}") for i, c in enumerate(kept)], *[c.alias(f"i{i}") for i, c in enumerate(asked)])
    n, m = len(kept), len(inputs)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = compute(*[batch.column(n + i) for i in range(m)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], *found], [*batch.schema.names[:n], *[f.name for f in new]])

    schema = T.StructType([*[T.StructField(f"k{i}", body.schema[i].dataType) for i in range(n)], *new.fields])
    return body.mapInArrow(apply, schema).toDF(*kept, *[f.name for f in new])
