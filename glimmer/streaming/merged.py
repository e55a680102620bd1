"""A table that a stream keeps current, in a bounded number of parts.

Every batch adds one part.  Eight parts of a level are merged into one of the
next, so reading costs about the same after a thousand batches as after ten.
The parts that make up the table change in one step: readers find the whole
table as of the last finished batch, also while the next one is written.
Parts that were merged stay on disk for readers that began earlier.

``merge`` reduces the rows of several parts to one row for each key.  It must
give the same result in whatever order and grouping parts are merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from glimmer.sources import commits

Merge = Callable[[DataFrame], DataFrame]

#: Parts of one level that are merged into one of the next.
FAN_IN = 8
_PARTS = "batch bigint, level int, path string"


def parts(spark: SparkSession, base: str) -> list[tuple[int, int, str]]:
    """(batch, level, path below ``base``) of the parts that make up the table now."""
    folder = commits.latest(spark, base)
    return [tuple(r) for r in spark.read.schema(_PARTS).json(f"{folder}/parts").collect()] if folder else []


def add_batch(spark: SparkSession, base: str, rows: DataFrame, batch: int, merge: Merge) -> None:
    """Add a batch to the table; one that was added before is passed over."""
    held = parts(spark, base)
    if held and batch <= max(p[0] for p in held):
        return
    folder, level = commits.new_folder(spark, base), 0
    name = folder.rsplit("/", 1)[1]
    merge(rows).write.parquet(f"{folder}/rows-0")
    held.append((batch, 0, f"{name}/rows-0"))
    while len(same := [p for p in held if p[1] == level]) >= FAN_IN:
        level += 1
        merge(spark.read.parquet(*(f"{base}/{p[2]}" for p in same))).write.parquet(f"{folder}/rows-{level}")
        held = [p for p in held if p not in same] + [(batch, level, f"{name}/rows-{level}")]
    spark.createDataFrame(held, _PARTS).coalesce(1).write.json(f"{folder}/parts")
    commits.commit(spark, folder)


def current(spark: SparkSession, base: str, merge: Merge, schema) -> DataFrame:
    """The table as of the last finished batch; ``schema`` is that of its rows, for a table without any batch yet."""
    paths = [f"{base}/{p[2]}" for p in parts(spark, base)]
    return merge(spark.read.schema(schema).parquet(*paths)) if paths else spark.createDataFrame([], schema)


def run(stream: DataFrame, out: str, merge: Merge, mode: str = "append") -> DataFrame:
    """Add all that has arrived in ``stream`` to the table below ``out``, and read it; a restart goes on where the last run stopped."""
    spark = stream.sparkSession
    query = (stream.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True)
             .foreachBatch(lambda rows, batch: add_batch(spark, f"{out}/table", rows, batch, merge)).start())
    query.awaitTermination()
    return current(spark, f"{out}/table", merge, stream.schema)
