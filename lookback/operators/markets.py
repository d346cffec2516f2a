"""Demand by place: how many members of each stage look where, and at what price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.operators.ranks import ranked

LEVELS = {"state": ("state",), "city": ("state", "city"), "zip": ("state", "city", "zip")}


def market_counts(members: DataFrame, key: str = S.KEY) -> DataFrame:
    """Members by stage and the exact median price of every state, city and postcode.

    ``members`` has one row per member: ``key``, ``state``, ``city``, ``zip``, ``stage`` and ``price``.  A NULL place
    is a market of its own.  Prices are ranked over all tasks, so a market may hold any share of the members.
    """
    places = [F.struct(F.lit(level).alias("level"), *(
        (F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in LEVELS["zip"])) for level, kept in LEVELS.items()]
    rows = members.select(key, "stage", "price", F.explode(F.array(*places)).alias("market"))
    counts = rows.groupBy("market").agg(F.count("*").alias("members"), *(
        F.count_if(F.col("stage") == stage).alias(stage.lower().replace(" ", "_")) for stage in S.STAGES))
    priced = ranked(rows.where(F.col("price").isNotNull() & ~F.isnan("price")).select("market", "price", key), "market", [F.asc("price"), F.asc(key)])
    middle = F.abs(2 * F.col("rank") - F.col("size") - 1) <= 1
    medians = priced.where(middle).groupBy("market").agg(F.avg("price").alias("median_price"))
    return counts.join(medians, "market", "left").select("market.*", *counts.columns[1:], "median_price")
