"""Continuous publishing of predicted stages into the keyed store.

Scoring output is read as a file stream.  Every micro-batch is reduced to
one write per member (the greatest ttl, then the greatest value) and added to
the store.  Because the merge takes a maximum, repeated rows, late rows and
batches replayed after a restart change nothing, whichever checkpoint the
stream runs with.  The checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.sources import store

WEEK_SECONDS = 7 * 86_400


def stage_writes(scored: DataFrame, expiry_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Scoring rows as store writes: (member_id, value = stage, ttl = scored_at + expiry)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", epoch, F.col("scored_at").cast("timestamp_ntz"))
    return scored.where(F.col("stage").isNotNull()).select(
        S.KEY, F.col("stage").alias("value"), (seconds + F.lit(expiry_seconds)).cast("bigint").alias("ttl"))


def run_publish_stream(spark: SparkSession, scored_stream: DataFrame, root: str, checkpoint: str,
                       expiry_seconds: int = WEEK_SECONDS, available_now: bool = True):
    """Starts the publishing stream; with ``available_now`` it stops when the input is drained."""
    writes = stage_writes(scored_stream, expiry_seconds)
    writer = writes.writeStream.foreachBatch(lambda batch, _: store.merge_changes(batch, root)) \
                   .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
