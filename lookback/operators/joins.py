"""Joins between profiles and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lookback import spec as S


def attach_score(profile: DataFrame, scores: DataFrame, keys: Sequence[str] = (S.KEY, S.SNAPSHOT)) -> DataFrame:
    """Inner equi-join of profile rows and propensity scores; repeats multiply.

    A hot key (one member holding many rows on both sides) is split by AQE's
    skew-join handling rather than landing in one task.
    """
    return profile.join(scores, list(keys), "inner")
