"""Model jobs: per-family classifiers, comparison, search, storage, scoring and clustering.

Training data is the labelled matrix (one row per surveyed member, snapshot
and response).  Rows are materialised once per job in the workspace, which
cuts the lineage before the many small fits, and fits that do not depend
on each other run concurrently from a small thread pool.
"""

from __future__ import annotations

import hashlib
import math
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.functions.random import uniform
from lookback.models.classifiers import (
    FAMILIES, StageModel, describe_params, fit, macro_f1_of, metrics_from_counts, pair_counts,
)
from lookback.models.clustering import best_clusterings
from lookback.operators.features import build_matrix, fill_all
from lookback.operators.filters import mask_windows
from lookback.operators.labels import attach_labels, normalize_survey, surveyed_rows
from lookback.operators.sampling import balance_classes, train_test_split
from lookback.plans.matrices import MODEL_FEATURES, label_variant_sets, split_rows, training_feature_snapshot
from lookback.session import materialize, path_exists, run_folder, workspace_path
from lookback.sources import read_profile, read_profiles, read_published_stage, read_survey_export, store
from lookback.sources.export import write_csv

SERVING_DATE = "20260221"
MODEL_NAME = "stage_model_20260224"
RUN_TIME = 1771920000
THREADS = 8
MODEL_FORMAT = 4  # layout of stored models; bump when it changes


def models_root(spark: SparkSession, data_dir: str) -> str:
    """Stored models of one input folder (models trained on other data never mix)."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return workspace_path(spark, "models", f"v{MODEL_FORMAT}", tag)


def _memory_gb(text: str) -> float:
    units = {"k": 1 / (1 << 20), "m": 1 / 1024, "g": 1.0, "t": 1024.0}
    text = text.strip().lower().rstrip("b")
    return float(text[:-1]) * units[text[-1]] if text and text[-1] in units else float(text or 1) / (1 << 30)


def fit_threads(spark: SparkSession, wanted: int = THREADS) -> int:
    """Concurrent fits: as asked on a cluster; in local mode about one per GB of driver heap,
    since the tasks of every fit share that heap."""
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return wanted
    heap = _memory_gb(sc.getConf().get("spark.driver.memory", "1g"))
    return max(1, min(wanted, int(heap)))


def parallel(fn: Callable, items: Sequence, threads: int = THREADS, light: bool = False) -> list:
    """Runs independent Spark jobs from a thread pool; ``light`` jobs ignore the heap-based cap."""
    spark = SparkSession.getActiveSession()
    workers = threads if light or spark is None else fit_threads(spark, threads)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items) or 1))) as pool:
        return list(pool.map(fn, items))


def split_data(spark: SparkSession, data_dir: str, scheme: int = 1) -> DataFrame:
    return materialize(split_rows(spark, data_dir, scheme), f"split_scheme_{scheme}")


def classify(spark: SparkSession, data_dir: str, family: str, scheme: int = 1) -> DataFrame:
    """Trains ``family`` on the train rows, stores it, and predicts every test row."""
    rows = split_data(spark, data_dir, scheme)
    model = fit(family, rows.where(F.col("split") == "train"), MODEL_FEATURES)
    model.save(run_folder(spark, f"models/{family}"))
    test = rows.where(F.col("split") == "test")
    pred = model.predict(test, keep=["label"])
    return pred.select(S.KEY, F.col("label").alias("actual"), "predicted")


def classify_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression with an L2 penalty."""
    return classify(spark, data_dir, "logistic")


def classify_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant: Gaussian stages with one pooled covariance."""
    return classify(spark, data_dir, "discriminant")


def classify_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority stage of the five nearest training rows."""
    return classify(spark, data_dir, "knn")


def classify_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision tree."""
    return classify(spark, data_dir, "tree")


def classify_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes."""
    return classify(spark, data_dir, "bayes")


def classify_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest."""
    return classify(spark, data_dir, "forest")


def classify_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees for the four stages."""
    return classify(spark, data_dir, "boosted")


def kfold_accuracy(rows: DataFrame, features: Sequence[str], families: Sequence[str], folds: int = 10,
                   seed: int = 10, label: str = "label", labels: Sequence[str] = S.STAGES,
                   threads: int = THREADS) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of per-fold accuracy for each family.

    Folds come from a hash of the member id, so a member's repeated rows never
    sit on both sides of a fold; training folds are rebalanced, test folds
    are scored as they are.  Folds without test rows are skipped.
    """
    data = materialize(rows.withColumn("_fold", F.floor(F.lit(folds) * uniform(seed, S.KEY)).cast("int")), "folds")
    present = sorted(r["_fold"] for r in data.select("_fold").distinct().collect())

    def training(f: int) -> DataFrame | None:
        train = materialize(balance_classes(data.where(F.col("_fold") != f), label), f"fold_{f}")
        return train if train.limit(1).count() else None

    train_sets = dict(zip(present, parallel(training, present, threads, light=True), strict=True))

    def run(task):
        family, f = task
        train = train_sets[f]
        if train is None:
            return family, f, None
        model = fit(family, train, features, label=label, labels=labels)
        pred = model.predict(data.where(F.col("_fold") == f), keep=[label])
        acc = pred.agg(F.avg((F.col(label) == F.col("predicted")).cast("double"))).first()[0]
        return family, f, acc

    results = parallel(run, [(fam, f) for fam in families for f in present], threads)
    out = {}
    for fam in families:
        accs = [a for (fm, _, a) in results if fm == fam and a is not None]
        mean = sum(accs) / len(accs) if accs else None
        std = math.sqrt(sum((a - mean) ** 2 for a in accs) / len(accs)) if accs else None
        out[fam] = (mean, std)
    return out


def compare_classifiers(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 10,
                        families: Sequence[str] = FAMILIES) -> DataFrame:
    """Ten-fold accuracy of every family on the scheme-1 labelled rows; the best mean is marked."""
    rows = label_variant_sets(spark, data_dir, [1]).drop("scheme")
    scores = kfold_accuracy(rows, MODEL_FEATURES, families, folds, seed)
    out = [(fam, scores[fam][0], scores[fam][1], i) for i, fam in enumerate(families)]
    best = max((r for r in out if r[1] is not None), key=lambda r: (r[1], -r[3]), default=None)
    df = spark.createDataFrame(out, "family string, mean_accuracy double, std_accuracy double, _pos int")
    return df.select("family", "mean_accuracy", "std_accuracy",
                     (F.col("family") == F.lit(best[0] if best else "")).alias("best"))


# Candidate settings for the model search, in evaluation order.
SEARCH_SPACE: tuple[tuple[str, dict], ...] = (
    ("logistic", {"reg": "1/n"}),
    ("logistic", {"reg": 0.01}),
    ("discriminant", {}),
    ("knn", {"k": 5}),
    ("tree", {"max_depth": 5}),
    ("tree", {"max_depth": 10}),
    ("bayes", {}),
    ("forest", {"trees": 50, "max_depth": 10}),
    ("forest", {"trees": 100, "max_depth": 15}),
    ("boosted", {"rounds": 171, "max_depth": 15, "rate": 0.396}),
    ("boosted", {"rounds": 40, "max_depth": 3, "rate": 0.2}),
)


def search_rows(spark: SparkSession, data_dir: str, validation_seed: int = 13,
                validation_fraction: float = 0.2) -> DataFrame:
    rows = split_data(spark, data_dir, 1).where(F.col("split") == "train")
    return rows.withColumn("_validation", uniform(validation_seed, S.KEY) < F.lit(validation_fraction))


def run_search(rows: DataFrame, max_candidates: int = 50, time_budget_seconds: float = 1800.0,
               space: Sequence[tuple[str, dict]] = SEARCH_SPACE) -> list[tuple]:
    """Fits candidates on the fitting rows and scores macro F1 on the validation rows.

    The candidate and time budgets are checked before each fit starts.
    """
    fit_rows = rows.where(~F.col("_validation"))
    val_rows = rows.where(F.col("_validation"))
    start = time.monotonic()
    chosen = list(space)[:max_candidates]

    def run(item):
        pos, (family, params) = item
        if time.monotonic() - start > time_budget_seconds:
            return None
        model = fit(family, fit_rows, MODEL_FEATURES, params=params)
        pred = model.predict(val_rows, keep=["label"]).select(F.col("label").alias("actual"), "predicted")
        return pos + 1, family, describe_params(family, params), macro_f1_of(pred), params

    return [r for r in parallel(run, list(enumerate(chosen))) if r is not None]


def model_search(spark: SparkSession, data_dir: str, max_candidates: int = 50,
                 time_budget_seconds: float = 1800.0) -> DataFrame:
    """Candidates ranked by validation macro F1; ``best`` marks the top (earliest on ties)."""
    results = run_search(search_rows(spark, data_dir), max_candidates, time_budget_seconds)
    best = max(results, key=lambda r: (r[3], -r[0]))[0] if results else None
    return spark.createDataFrame([(r[0], r[1], r[2], float(r[3]), r[0] == best) for r in results],
                                 "candidate int, family string, params string, macro_f1 double, best boolean")


def save_best_model(spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME,
                    max_candidates: int = 50, time_budget_seconds: float = 1800.0) -> DataFrame:
    """Stores the search winner, refitted on its fitting rows, under ``model_name``.

    A model already stored under that name is kept as it is; other names are
    never touched.
    """
    path = f"{models_root(spark, data_dir)}/{model_name}"
    if not path_exists(spark, f"{path}/meta/_SUCCESS"):
        rows = search_rows(spark, data_dir)
        results = run_search(rows, max_candidates, time_budget_seconds)
        top = max(results, key=lambda r: (r[3], -r[0]))
        model = fit(top[1], rows.where(~F.col("_validation")), MODEL_FEATURES, params=top[4])
        model.params = {**model.params, "macro_f1": top[3], "model_name": model_name}
        model.save(path)
    stored = StageModel.load(path)
    return spark.createDataFrame(
        [(model_name, stored.family, float(stored.params.get("macro_f1", 0.0)), len(stored.features),
          list(stored.labels))],
        "model_name string, family string, macro_f1 double, features int, labels array<string>")


def load_or_train(spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME) -> StageModel:
    path = f"{models_root(spark, data_dir)}/{model_name}"
    if not path_exists(spark, f"{path}/meta/_SUCCESS"):
        save_best_model(spark, data_dir, model_name)
    return StageModel.load(path)


def scoring_matrix(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE) -> DataFrame:
    """The snapshot's training-layout matrix with missing features as 0 (the model's input)."""
    return fill_all(training_feature_snapshot(spark, data_dir, snapshot), list(MODEL_FEATURES))


def batch_score(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE, model_name: str = MODEL_NAME,
                run_date: str = "20260224") -> DataFrame:
    """Scores every member of the snapshot with the stored model; writes headerless CSV for the run date.

    The model is not refitted.  Where none is stored under the name yet, ``save_best_model`` runs first.
    """
    model = load_or_train(spark, data_dir, model_name)
    scored = model.predict(scoring_matrix(spark, data_dir, snapshot)).select(S.KEY, F.col("predicted").alias("stage"))
    folder = run_folder(spark, f"exports/scores/{run_date}")
    write_csv(scored, folder, header=False)
    return spark.read.schema("member_id string, stage string").csv(folder, header=False)


def daily_score_publish(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE,
                        model_name: str = MODEL_NAME, now: int = RUN_TIME, days: int = 7) -> DataFrame:
    """The daily run: require the day's features, load or train the model, score, publish with expiry."""
    missing = [w for w in S.WINDOWS
               if read_profile(spark, data_dir, w).where(F.col(S.SNAPSHOT) == snapshot).limit(1).count() == 0]
    if missing:
        raise RuntimeError(f"no features for {snapshot} in windows {missing}")
    model = load_or_train(spark, data_dir, model_name)
    scored = model.predict(scoring_matrix(spark, data_dir, snapshot)).select(S.KEY, F.col("predicted").alias("value"))
    root = run_folder(spark, "stores/daily")
    store.seed_store(spark, root, read_published_stage(spark, data_dir))
    store.publish_with_ttl(spark, root, scored, now, days)
    return store.read_store(spark, root, now)


def _metrics_row(pred: DataFrame) -> tuple[float, float, float, float]:
    m = metrics_from_counts(pair_counts(pred))
    prec = [v["precision"] or 0.0 for v in m["classes"].values()]
    rec = [v["recall"] or 0.0 for v in m["classes"].values()]
    return min(prec), min(rec), float(m["macro_f1"]), 0.0


def compare_labelings(spark: SparkSession, data_dir: str, family: str = "boosted") -> DataFrame:
    """One model per survey label scheme; schemes compared by worst-stage precision and recall."""
    every = materialize(train_test_split(label_variant_sets(spark, data_dir)), "split_schemes")

    def run(scheme):
        rows = every.where(F.col("scheme") == scheme)
        model = fit(family, rows.where(F.col("split") == "train"), MODEL_FEATURES)
        test = rows.where(F.col("split") == "test")
        pred = model.predict(test, keep=["label"]).select(F.col("label").alias("actual"), "predicted")
        n = test.count()
        p, r, f1, _ = _metrics_row(pred)
        return scheme, n, p, r, f1

    out = parallel(run, [1, 2, 3], threads=3)
    return spark.createDataFrame(out, "scheme int, test_rows bigint, min_precision double, min_recall double, "
                                      "macro_f1 double")


def history_ablation(spark: SparkSession, data_dir: str, family: str = "boosted") -> DataFrame:
    """One fixed model scored with only the first 1..5 windows visible (the rest zeroed)."""
    rows = split_data(spark, data_dir, 1)
    model = fit(family, rows.where(F.col("split") == "train"), MODEL_FEATURES)
    test = rows.where(F.col("split") == "test")
    scenarios = range(1, len(S.WINDOWS) + 1)
    masked = [mask_windows(test, S.TRAINING_SPEC, S.WINDOWS[k:]).withColumn("scenario", F.lit(k)) for k in scenarios]
    pred = model.predict(reduce(DataFrame.unionByName, masked), keep=["scenario", "label"])
    found = pred.groupBy("scenario", "label", "predicted").count().collect()
    out = []
    for k in scenarios:
        counts = {(r["label"], r["predicted"]): r["count"] for r in found if r["scenario"] == k}
        total = sum(counts.values())
        acc = sum(n for (a, p), n in counts.items() if a == p) / total if total else None
        out.append((k, ",".join(S.suffix(w) for w in S.WINDOWS[:k]), acc, float(metrics_from_counts(counts)["macro_f1"])))
    return spark.createDataFrame(out, "scenario int, visible string, accuracy double, macro_f1 double")


def backtest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled matrix row of both surveys, with the day its response began."""
    survey = normalize_survey(read_survey_export(spark, data_dir).union(read_survey_export(spark, data_dir, "survey_panel")))
    matrix = build_matrix(surveyed_rows(read_profiles(spark, data_dir), survey), S.TRAINING_SPEC)
    rows = attach_labels(matrix, survey, keep=["start_date"]).where(F.col("stage_label_1").isin(list(S.STAGES)))
    return fill_all(rows.select(S.KEY, S.SNAPSHOT, "start_date", *MODEL_FEATURES, F.col("stage_label_1").alias("label")))


def split_by_date(rows: DataFrame, cut: str) -> tuple[DataFrame, DataFrame]:
    """Rows wholly before ``cut``, and rows wholly from then on of members who have none before."""
    train = rows.where((F.col(S.SNAPSHOT) < cut) & (F.col("start_date") < cut))
    test = rows.where((F.col(S.SNAPSHOT) >= cut) & (F.col("start_date") >= cut))
    return train, test.join(train.select(S.KEY), S.KEY, "left_anti")


def stage_model_backtest(spark: SparkSession, data_dir: str, cuts: Sequence[str] = ("20260208", "20260212", "20260216")) -> DataFrame:
    """For each cut date: how well a model of everything labelled before it predicts members who answer later."""
    rows = materialize(backtest_rows(spark, data_dir), "backtest")

    def run(cut: str) -> tuple:
        train, test = split_by_date(rows, cut)
        sizes = train.count(), test.count()
        if not all(sizes):
            return cut, *sizes, None, None
        counts = pair_counts(fit("boosted", train, MODEL_FEATURES).predict(test, keep=["label"]), "label")
        right = sum(n for (actual, predicted), n in counts.items() if actual == predicted)
        return cut, *sizes, right / sizes[1], float(metrics_from_counts(counts)["macro_f1"])

    return spark.createDataFrame(parallel(run, cuts), "cut_date string, train_rows long, test_rows long, accuracy double, macro_f1 double")


def feature_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Boosted trees on all labelled rows; features ranked by their share of all splits' gain."""
    rows = materialize(label_variant_sets(spark, data_dir, [1]).drop("scheme"), "importance")
    model = fit("boosted", rows, MODEL_FEATURES)
    feats, gain = list(MODEL_FEATURES), model.trees.gain.tolist()
    norm = [x / sum(gain) if sum(gain) > 0 else 0.0 for x in gain]
    ranked = sorted(range(len(feats)), key=lambda i: (-norm[i], i))[:top]
    return spark.createDataFrame([(r + 1, feats[i], float(norm[i])) for r, i in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def behaviour_rows(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE) -> DataFrame:
    """30-day rows of the snapshot, exact repeats once, behaviour columns with NULL and NaN as 0."""
    from lookback.operators.features import distinct_projection
    df = distinct_projection(read_profile(spark, data_dir, 30).where(F.col(S.SNAPSHOT) == F.lit(snapshot)),
                             [S.KEY, "ldp_dominant_segment", *S.BEHAVIOUR_COLUMNS])
    types = {f.name: f.dataType for f in df.schema.fields}
    feats = []
    for c in S.BEHAVIOUR_COLUMNS:
        x = F.col(c).cast("double")
        feats.append(F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0)).alias(c))
    del types
    return df.select(S.KEY, F.col("ldp_dominant_segment").alias("segment"), *feats)


def kmeans_elbow(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE, max_k: int = 9,
                 starts: int = 10) -> DataFrame:
    """Cost of k = 1..max_k clusters per segment, relative to k = 1.  A segment without rows costs 0."""
    rows = behaviour_rows(spark, data_dir, snapshot).where(F.col("segment").isin(list(S.SEGMENTS)))
    data = materialize(rows, "kmeans_elbow")
    found = best_clusterings(data, "segment", S.BEHAVIOUR_COLUMNS, range(1, max_k + 1), starts)
    counts = {r["segment"]: r["count"] for r in data.groupBy("segment").count().collect()}
    out = []
    for segment in S.SEGMENTS:
        costs = [found[segment, k].cost if segment in counts else 0.0 for k in range(1, max_k + 1)]
        out += [(segment, k, counts.get(segment, 0), cost, cost / costs[0] if costs[0] else None) for k, cost in enumerate(costs, 1)]
    return spark.createDataFrame(out, "segment string, k int, rows bigint, cost double, relative_cost double")


def kmeans_segments(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE, k: int = 5,
                    starts: int = 10, segment: str = "for sale") -> DataFrame:
    """Assigns each for-sale 30-day profile to one of k behaviour clusters; stores the centres."""
    data = materialize(behaviour_rows(spark, data_dir, snapshot).where(F.col("segment") == segment), "kmeans_segments")
    found = best_clusterings(data, "segment", S.BEHAVIOUR_COLUMNS, [k], starts, least_move=1e-7)
    if not found:
        return spark.createDataFrame([], f"{S.KEY} string, cluster int, distance double")
    centres = found[segment, k].centres.tolist()
    spark.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>").write.parquet(run_folder(spark, "models/kmeans_segments"))
    vec = F.array(*S.BEHAVIOUR_COLUMNS)
    apart = [F.aggregate(F.zip_with(vec, F.lit(c), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x) for c in centres]
    nearest = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(n).alias("n")) for n, d in enumerate(apart)]))
    return data.select(S.KEY, nearest.alias("m")).select(S.KEY, F.col("m.n").alias("cluster"), F.sqrt("m.d").alias("distance"))
