"""Iterative random-forest imputation of the study rows (MissForest, Stekhoven and Buhlmann 2012).

Start from column means; in each round fit one Spark ML random forest per
incomplete column on the rows where it is present (predicting it from the
other columns' current values) and replace its missing cells with the
predictions.  Stop when the relative change of the imputed cells grows, and
return the previous round.  The per-column fits of a round are independent
and run concurrently; each round's matrix is written to the workspace and
read back, so the lineage stays one round long.
"""

from __future__ import annotations

from itertools import count

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback import spec as S
from lookback.functions.sql import quote, select_sql
from lookback.models.classifiers import row_ids
from lookback.operators.impute import column_statistic
from lookback.plans.modelling import THREADS, materialize, parallel
from lookback.plans.study import STUDY_DATE, STUDY_FEATURES, study_data

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _missing_sql(c: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"({quote(c)} IS NULL OR isnan({quote(c)}))"
    return f"{quote(c)} IS NULL"


def impute_forest(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE, trees: int = 20,
                  max_depth: int = 6, seed: int = 5) -> DataFrame:
    """Study rows with every missing value filled by iterated forest predictions; types kept."""
    rows = study_data(spark, data_dir, snapshot)
    types = {f.name: f.dataType for f in rows.schema.fields}
    cols = list(STUDY_FEATURES)
    keyed = row_ids(rows, "_rid")
    masks = [f"{_missing_sql(c, types[c])} AS {quote('_m_' + c)}" for c in cols]
    means = column_statistic(rows, cols, "mean")
    start = [f"CASE WHEN {_missing_sql(c, types[c])} THEN {means[c] if means[c] is not None else 'NULL'} "
             f"ELSE CAST({quote(c)} AS DOUBLE) END AS {quote(c)}" for c in cols]
    current = materialize(select_sql(keyed, ["_rid", quote(S.KEY)] + masks + start), "forest_round_0")
    counts = current.agg(*[F.sum(F.col(f"_m_{c}").cast("int")).alias(c) for c in cols]).first()
    todo = sorted([c for c in cols if (counts[c] or 0) > 0 and means[c] is not None], key=lambda c: counts[c])
    prev_change = float("inf")
    for rnd in count(1):
        def fit_one(c, frame=current):
            others = [o for o in cols if o != c and means[o] is not None]
            model = Pipeline(stages=[
                VectorAssembler(inputCols=others, outputCol=f"_v_{c}", handleInvalid="keep"),
                RandomForestRegressor(featuresCol=f"_v_{c}", labelCol=c, predictionCol=f"_p_{c}",
                                      numTrees=trees, maxDepth=max_depth, seed=seed),
            ]).fit(frame.where(~F.col(f"_m_{c}")))
            return c, model

        models = dict(parallel(fit_one, todo, THREADS))
        scored = current
        for c in todo:
            scored = models[c].transform(scored).drop(f"_v_{c}")
        updated = scored.select("_rid", S.KEY, *[f"_m_{c}" for c in cols], *[
            (F.when(F.col(f"_m_{c}"), F.col(f"_p_{c}")).otherwise(F.col(c)) if c in todo else F.col(c)).alias(c)
            for c in cols])
        updated = materialize(updated, f"forest_round_{rnd}")
        joined = updated.alias("n").join(current.alias("o"), "_rid")
        num = sum((F.when(F.col(f"n._m_{c}"), (F.col(f"n.{c}") - F.col(f"o.{c}")) ** 2).otherwise(0.0)
                   for c in todo), F.lit(0.0))
        den = sum((F.when(F.col(f"n._m_{c}"), F.col(f"n.{c}") ** 2).otherwise(0.0) for c in todo), F.lit(0.0))
        stats = joined.agg(F.sum(num).alias("num"), F.sum(den).alias("den")).first()
        change = (stats["num"] or 0.0) / stats["den"] if stats["den"] else 0.0
        if change >= prev_change:
            break
        prev_change, current = change, updated
        if change == 0.0:
            break
    out = []
    for c in cols:
        dt = types[c]
        if isinstance(dt, _INTEGRAL):
            out.append(F.col(c).cast("double").cast(dt).alias(c))
        else:
            out.append(F.col(c).cast(dt).alias(c))
    return current.select(S.KEY, *out)
