"""Stage classifiers behind one interface: fit, predict, save and load.

Every family predicts a stage name from a list of feature columns:

- ``logistic``: multinomial logistic regression, L2 penalty (own estimator);
- ``discriminant``: Gaussian classes with one pooled covariance (own estimator);
- ``knn``: majority of the k nearest training rows (exact, cluster-pruned search);
- ``tree``, ``bayes`` (Gaussian), ``forest``: Spark ML classifiers;
- ``boosted``: gradient-boosted trees, one for each stage a round (own estimator).

A stored model keeps its family, settings, feature names and stage
vocabulary next to the fitted stages, and scoring matches features by name.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, NaiveBayes, RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.models import linear, neighbors
from lookback.models.boosting import Trees, fit_trees, predict_class
from lookback.models.logistic import fit_logistic
from lookback.session import path_exists

FAMILIES: tuple[str, ...] = ("logistic", "discriminant", "knn", "tree", "bayes", "forest", "boosted")

# Default settings per family.
DEFAULTS: dict[str, dict] = {
    "logistic": {"reg": "1/n", "max_iter": 500},
    "discriminant": {},
    "knn": {"k": 5},
    "tree": {"max_depth": 10},
    "bayes": {},
    "forest": {"trees": 50, "max_depth": 10},
    "boosted": {"rounds": 171, "max_depth": 15, "rate": 0.396},
}


def feature_array(features: Sequence[str]) -> F.Column:
    """The features as an array of doubles (missing values as 0), built from a single SQL expression."""
    return F.expr(f"array({', '.join(f'coalesce(CAST(`{c}` AS DOUBLE), 0.0)' for c in features)})")


def feature_vector(features: Sequence[str]) -> F.Column:
    """The same as one ML vector."""
    return array_to_vector(feature_array(features))


def label_index(label: str, labels: Sequence[str]) -> F.Column:
    """Stage name -> 0-based index in the vocabulary, as a double (NULL when unknown)."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label))
    return F.when(pos > 0, (pos - F.lit(1)).cast("double"))


@dataclass
class StageModel:
    family: str
    features: list[str]
    labels: list[str] = field(default_factory=lambda: list(S.STAGES))
    params: dict = field(default_factory=dict)
    pipeline: PipelineModel | None = None
    linear_params: dict | None = None
    knn_refs: DataFrame | None = None
    knn_index: dict | None = None
    trees: Trees | None = None

    def check_features(self, df: DataFrame) -> None:
        missing = [c for c in self.features if c not in df.columns]
        if missing:
            raise ValueError(f"input lacks model features: {missing[:5]}{'...' if len(missing) > 5 else ''}")

    def predict(self, df: DataFrame, key: str = S.KEY, keep: Sequence[str] = ()) -> DataFrame:
        """Adds ``predicted`` (a stage name); other columns listed in ``keep`` are carried along."""
        self.check_features(df)
        carry = [key, *[c for c in keep if c != key]]
        if self.family in ("discriminant", "logistic", "boosted"):
            model = self.trees if self.family == "boosted" else linear.LinearScores.of(self.linear_params)
            return predict_class(df, feature_array(self.features), model, self.labels, carry)
        if self.family == "knn":
            rows = row_ids(df.select(*carry, *self.features), "_qid")
            nn = neighbors.nearest_neighbours(rows, self.knn_refs, self.features, int(self.params.get("k", 5)),
                                              "_qid", "_rid", self.knn_index)
            voted = neighbors.knn_vote(nn, self.knn_refs, "_qid", "_rid", "label")
            return rows.join(voted, "_qid", "left").select(*carry, "predicted")
        out = self.pipeline.transform(df.select(*carry, feature_vector(self.features).alias("_features")))
        return out.select(*carry, "predicted")

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        meta = {"family": self.family, "features": self.features, "labels": self.labels, "params": self.params,
                "linear": self.linear_params, "knn_index": self.knn_index}
        if self.pipeline is not None:
            self.pipeline.write().save(f"{path}/pipeline")
        if self.knn_refs is not None:
            self.knn_refs.write.mode("errorifexists").parquet(f"{path}/refs")
        if self.trees is not None:
            spark.createDataFrame([(self.trees.packed(),)], "trees binary").write.mode("errorifexists").parquet(f"{path}/trees")
        # Written last: a model counts as stored once this exists.
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("errorifexists").json(f"{path}/meta")

    @classmethod
    def load(cls, path: str) -> "StageModel":
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        model = cls(meta["family"], meta["features"], meta["labels"], meta["params"])
        model.linear_params = meta.get("linear")
        model.knn_index = meta.get("knn_index")
        if path_exists(spark, f"{path}/pipeline"):
            model.pipeline = PipelineModel.load(f"{path}/pipeline")
        if path_exists(spark, f"{path}/refs"):
            model.knn_refs = spark.read.parquet(f"{path}/refs")
        if path_exists(spark, f"{path}/trees"):
            model.trees = Trees.unpacked(bytes(spark.read.parquet(f"{path}/trees").first()["trees"]))
        return model


def row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Adds a row id from the row's content, numbering exact repeats, so a recomputed
    partition (after a lost executor) gets the same ids."""
    h = F.xxhash64(*[F.col(c) for c in rows.columns], *[F.col(c).isNull() for c in rows.columns])
    with_h = rows.withColumn("_h", h)
    n = F.row_number().over(Window.partitionBy("_h").orderBy("_h"))
    return with_h.withColumn(name, F.concat_ws(":", F.col("_h").cast("string"), n.cast("string"))).drop("_h")


def _estimator(family: str, params: dict, seed: int):
    if family == "tree":
        return DecisionTreeClassifier(featuresCol="_features", labelCol="_label", maxMemoryInMB=64,
                                      maxDepth=min(30, int(params.get("max_depth", 10))), seed=seed)
    if family == "bayes":
        return NaiveBayes(featuresCol="_features", labelCol="_label", modelType="gaussian")
    if family == "forest":
        return RandomForestClassifier(featuresCol="_features", labelCol="_label", maxMemoryInMB=64,
                                      numTrees=int(params.get("trees", 50)),
                                      maxDepth=min(30, int(params.get("max_depth", 10))), seed=seed)
    raise ValueError(f"unknown family {family!r}")


def fit(family: str, train: DataFrame, features: Sequence[str], label: str = "label",
        labels: Sequence[str] = S.STAGES, params: dict | None = None, seed: int = 42,
        key: str = S.KEY) -> StageModel:
    """Fits one family on ``train`` (rows whose label is one of ``labels``)."""
    params = {**DEFAULTS.get(family, {}), **(params or {})}
    features = list(features)
    labels = list(labels)
    rows = train.where(F.col(label).isin(labels))
    if family == "discriminant":
        lp = linear.fit_discriminant(rows, features, label, labels)
        return StageModel(family, features, labels, params, linear_params=lp)
    if family == "boosted":
        return StageModel(family, features, labels, params,
                          trees=fit_trees(rows, feature_array(features), label_index(label, labels), len(labels), **params))
    if family == "knn":
        refs = row_ids(rows.select(*features, F.col(label).alias("label")), "_rid")
        index = neighbors.build_index(refs, features)
        return StageModel(family, features, labels, params, knn_refs=refs, knn_index=index)
    if family == "logistic":
        # ``reg`` is the penalty per row; "1/n" makes it 1 for all rows together.
        penalty = 1.0 if params["reg"] == "1/n" else float(params["reg"]) * rows.count()
        return StageModel(family, features, labels, params, linear_params=fit_logistic(
            rows, feature_array(features), label_index(label, labels), labels, features, penalty, int(params["max_iter"])))
    prepared = rows.select(feature_vector(features).alias("_features"), label_index(label, labels).alias("_label"))
    fitted = Pipeline(stages=[_estimator(family, params, seed)]).fit(prepared)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    pipeline = PipelineModel(stages=[*fitted.stages, to_text])
    return StageModel(family, features, labels, params, pipeline=pipeline)


def describe_params(family: str, params: dict | None) -> str:
    merged = {**DEFAULTS.get(family, {}), **(params or {})}
    return ", ".join(f"{k}={v}" for k, v in sorted(merged.items()))


def metrics_from_counts(counts: dict[tuple[str, str], int], labels: Sequence[str] = S.STAGES) -> dict:
    """Per-class precision, recall and F1, and macro F1, from (actual, predicted) counts.

    Undefined precision or recall is None and gives that class F1 0.
    """
    out = {}
    for lab in labels:
        tp = counts.get((lab, lab), 0)
        pred = sum(n for (a, p), n in counts.items() if p == lab and a in labels)
        act = sum(n for (a, p), n in counts.items() if a == lab and p in labels)
        precision = tp / pred if pred else None
        recall = tp / act if act else None
        f1 = 0.0 if not precision or not recall else 2 * precision * recall / (precision + recall)
        out[lab] = {"tp": tp, "predicted": pred, "actual": act, "precision": precision, "recall": recall, "f1": f1}
    macro = sum(v["f1"] for v in out.values()) / len(labels)
    return {"classes": out, "macro_f1": macro}


def pair_counts(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> dict:
    """(actual, predicted) -> count, from one aggregate (sized by the number of classes squared)."""
    return {(r[0], r[1]): r[2] for r in pairs.groupBy(actual, predicted).count().collect()}


def macro_f1_of(pairs: DataFrame, labels: Sequence[str] = S.STAGES) -> float:
    """Macro F1 (plain mean of per-class F1; undefined precision or recall gives F1 0)."""
    return float(metrics_from_counts(pair_counts(pairs), labels)["macro_f1"])
