"""Classification metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback import spec as S


def confusion_matrix(pairs: DataFrame, labels: Sequence[str] = S.STAGES,
                     actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts per (actual, predicted) over the label grid, zeros included.

    Pairs whose actual or predicted value is not one of ``labels`` are left out.
    """
    spark = pairs.sparkSession
    valid = pairs.where(F.col(actual).isin(list(labels)) & F.col(predicted).isin(list(labels)))
    counts = valid.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).count()
    grid = spark.createDataFrame([(a, p, i, j) for i, a in enumerate(labels) for j, p in enumerate(labels)],
                                 "actual string, predicted string, _ai int, _pj int")
    out = grid.join(counts, ["actual", "predicted"], "left")
    return out.select("actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      "_ai", "_pj").orderBy("_ai", "_pj").drop("_ai", "_pj")


def class_metrics(confusion: DataFrame, labels: Sequence[str] = S.STAGES) -> DataFrame:
    """Precision, recall and F1 per class, and macro F1, from confusion counts.

    Precision or recall with a zero divisor is NULL; that class's F1 is 0.
    Macro F1 is the plain mean of the class F1 values.
    """
    tp = confusion.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("stage"),
                                                                         F.col("count").alias("tp"))
    pred = confusion.groupBy(F.col("predicted").alias("stage")).agg(F.sum("count").alias("predicted"))
    act = confusion.groupBy(F.col("actual").alias("stage")).agg(F.sum("count").alias("actual"))
    spark = confusion.sparkSession
    order = spark.createDataFrame([(s, i) for i, s in enumerate(labels)], "stage string, _o int")
    m = order.join(tp, "stage", "left").join(pred, "stage", "left").join(act, "stage", "left")
    m = m.select("stage", "_o", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("tp", "predicted", "actual")])
    precision = F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("actual").cast("double"))
    m = m.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision").isNull() | F.col("recall").isNull()
                | ((F.col("precision") + F.col("recall")) == F.lit(0.0)), F.lit(0.0)).otherwise(
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    m = m.withColumn("f1", f1)
    macro = m.agg(F.sum("f1") / F.lit(float(len(labels)))).scalar()
    return m.withColumn("macro_f1", macro).orderBy("_o").select(
        "stage", "tp", "predicted", "actual", "precision", "recall", "f1", "macro_f1")


def accuracy(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    return pairs.agg(F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy"))
