"""Incremental serving matrices as window partitions arrive.

The five window tables are read as file streams.  Each micro-batch names
the snapshot dates it touched; those dates' matrices are rebuilt from the
full tables (so rows arriving late for a date already built are included)
and replace only those dates' partitions of the output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import spec as S


def rebuild_snapshots(profiles: Mapping[int, DataFrame], dates: list[str], output: str,
                      spec: S.FeatureSpec = S.SERVING_SPEC) -> None:
    """Rebuilds the matrices of ``dates`` and replaces those date partitions of ``output``."""
    if not dates:
        return
    day = {w: df.where(F.col(S.SNAPSHOT).isin(dates)) for w, df in profiles.items()}
    keyed = S.FeatureSpec(spec.name, spec.features, spec.windows, spec.cap, spec.iso_weekday,
                          window_keys=False, fill_absent=spec.fill_absent)
    matrix = build_matrix_with_snapshot(day, keyed)
    matrix.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
           .partitionBy(S.SNAPSHOT).parquet(output)


def build_matrix_with_snapshot(profiles: Mapping[int, DataFrame], spec: S.FeatureSpec) -> DataFrame:
    """The matrix plus its snapshot column (for partitioned output)."""
    from lookback.operators.features import align_windows, calendar_columns, clean_window, fill_all
    cleaned = {w: clean_window(profiles[w], w, spec) for w in spec.windows}
    aligned = align_windows(cleaned, spec)
    cols = [F.col(S.KEY), *calendar_columns(F.col(S.SNAPSHOT), spec.iso_weekday)]
    cols += [F.col(c) for c in spec.all_feature_names()]
    out = aligned.select(*cols, F.col(S.SNAPSHOT))
    if spec.fill_absent:
        out = fill_all(out, spec.all_feature_names())
    return out


def run_snapshot_stream(spark: SparkSession, streams: Mapping[int, DataFrame],
                        profiles: Callable[[], Mapping[int, DataFrame]], output: str, checkpoint: str,
                        spec: S.FeatureSpec = S.SERVING_SPEC,
                        available_now: bool = True):
    """Starts the stream that keeps ``output`` current; returns the streaming query.

    ``profiles`` reads the window tables anew for each batch, so that files added since are seen.
    """
    touched = None
    for w, df in streams.items():
        part = df.select(F.col(S.SNAPSHOT))
        touched = part if touched is None else touched.unionByName(part)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The set of dates in one batch is small (days, not rows), so it is collected.
        dates = sorted(r[0] for r in batch.distinct().collect() if r[0] is not None)
        rebuild_snapshots(profiles(), dates, output, spec)

    writer = touched.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
