"""Exact ranks and distribution distances over values that no single task could sort.

Rows are sorted over all tasks by value range.  What a task has to know of the
ranges before its own is one count, so the ranges are summed up in a small table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookback.session import bounded_broadcast, materialize


def ranked(df: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """``df`` with each row's ``rank`` within its ``group``, from 1 in the given order, and the group's ``size``.

    The order must tell all rows of a group apart.  Sorted rows are stored with their range and place, so that
    ranks stay the same if a task is repeated.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()
    rows = df.repartitionByRange(tasks, group, *order).sortWithinPartitions(group, *order)
    rows = materialize(rows.withColumn("_place", place).withColumn("_range", F.shiftright("_place", 33)), "ranked")
    parts = rows.groupBy(group, "_range").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_range", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                         F.sum("_n").over(Window.partitionBy(group)).alias("size"))
    found = rows.join(bounded_broadcast(parts), [group, "_range"])
    return found.select(*df.columns, (F.col("_place") - F.col("_first") + F.col("_before") + 1).alias("rank"), "size")


def distribution_distances(df: DataFrame, by: str, base: str, columns: Sequence[str]) -> DataFrame:
    """For each value of ``by`` but ``base`` and each column: how far its distribution is from that of ``base``.

    The distance is the largest difference between the shares of rows up to any value (two-sample Kolmogorov-Smirnov).
    Equal values are counted before anything is sorted, and each range of values reports how far its running
    difference goes up and down, so no task sees a whole column.  Columns are numeric without nulls.

    Output: ``by``, ``column_name``, ``baseline_rows``, ``rows`` and ``distance`` (NULL if ``base`` has no rows).
    Differences are whole numbers until the last step, exact while a product of two row counts fits a long.
    """
    spark = df.sparkSession
    pairs = ", ".join(f"{i}, CAST(`{c}` AS DOUBLE)" for i, c in enumerate(columns))
    counts = (df.selectExpr(f"`{by}` AS part", f"stack({len(columns)}, {pairs}) AS (i, v)")
              .groupBy("i", "v", "part").agg(F.count("*").alias("n")))
    counts = materialize(counts, "value_counts")
    sizes = {r.part: r.n for r in counts.where("i = 0").groupBy("part").agg(F.sum("n").alias("n")).collect()}
    parts = sorted(sizes)
    size, base_size = np.array([sizes[p] for p in parts], np.int64), sizes.get(base, 0)
    at_base = parts.index(base) if base in sizes else None

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per column met in this range of values: the running difference at its end, its highest and its lowest."""
        column, state = None, None
        for batch in batches:
            numbers = batch.column("i").to_numpy()
            kinds = batch.column("kinds")
            row = np.repeat(np.arange(len(batch)), np.diff(kinds.offsets.to_numpy()))
            part, n = (kinds.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(2))
            for start in [0, *np.flatnonzero(np.diff(numbers)) + 1] if len(batch) else ():
                end = start + int(np.searchsorted(numbers[start:], numbers[start], "right"))
                if numbers[start] != column:
                    if column is not None:
                        yield summary(column, *state)
                    column, state = numbers[start], np.zeros((3, len(parts)), np.int64)
                inside = (row >= start) & (row < end)
                step = np.zeros((end - start, len(parts)), np.int64)
                step[row[inside] - start, part[inside]] = n[inside]
                total = step.cumsum(axis=0)
                apart = total[:, [at_base]] * size - total * base_size + state[0]
                state = np.stack([apart[-1], np.maximum(state[1], apart.max(axis=0)), np.minimum(state[2], apart.min(axis=0))])
        if column is not None:
            yield summary(column, *state)

    def summary(column: int, end: np.ndarray, high: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(parts), column, np.int32)), pa.array(np.arange(len(parts), dtype=np.int32)),
                                           *map(pa.array, (end, high, low))], ["i", "part", "end", "high", "low"])

    names = F.lit(list(columns)).cast("array<string>")
    grid = spark.createDataFrame([(n, p, int(sizes[p])) for n, p in enumerate(parts) if p != base], "part int, name string, rows long")
    grid = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(columns) - 1))).alias("i"))
    if at_base is None:
        distance, found = F.lit(None).cast("double"), grid
    else:
        number = F.element_at(F.create_map(*[F.lit(x) for n, p in enumerate(parts) for x in (p, n)]), F.col("part")).alias("part")
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        values = (counts.select("i", "v", number, "n").repartitionByRange(tasks, "i", "v")
                  .groupBy("i", "v").agg(F.collect_list(F.struct("part", "n")).alias("kinds"))
                  .sortWithinPartitions("i", "v").select("i", "kinds"))
        walked = values.mapInArrow(walk, "i int, part int, end long, high long, low long")
        walked = materialize(walked.withColumn("range", F.spark_partition_id()), "ranges")
        before = Window.partitionBy("i", "part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        start = F.coalesce(F.sum("end").over(before), F.lit(0))
        most = walked.select("i", "part", F.greatest(start + F.col("high"), -(start + F.col("low"))).alias("most"))
        found = grid.join(most.groupBy("i", "part").agg(F.max("most").alias("most")), ["i", "part"])
        distance = F.col("most") / (F.col("rows") * F.lit(float(base_size)))
    return found.select(F.col("name").alias(by), F.element_at(names, F.col("i") + 1).alias("column_name"),
                        F.lit(base_size).cast("long").alias("baseline_rows"), "rows", distance.alias("distance"))
