import numpy as np
from pyspark.sql import functions as F

from lookback.llm.queries import quality_sample
from lookback.llm.resample import cut_for_top, resample


def test_share_is_exact_and_prefers_text_like_the_target(spark):
    good, bad = "a calm and clear piece of writing with sense ", "buy now $$$ win win click click here now "
    rows = [(n, (good if n % 4 else bad) * (4 + n % 3) + f"n{n % 11}", True if n % 8 == 1 else None) for n in range(400)]
    found = resample(spark.createDataFrame(rows, "doc_id long, text string, target boolean"), 0.75)
    kept = {r.doc_id for r in found.where("kept").collect()}
    assert found.count() == 400 and len(kept) == 300
    assert sum(1 for n in kept if n % 4) > 290


def test_long_texts_are_kept_as_often_as_short_ones(spark):
    rng = np.random.default_rng(5)
    text = lambda n: " ".join(f"w{k}" for k in rng.zipf(1.3, 3000 if n % 2 else 60) % 5000)
    rows = [(n, text(n), n < 60) for n in range(400)]
    kept = [r.doc_id for r in resample(spark.createDataFrame(rows, "doc_id long, text string, target boolean"), 0.5).where("kept").collect()]
    long, labelled = sum(n % 2 for n in kept), sum(n < 60 for n in kept)
    assert len(kept) == 200 and 60 < long < 140 and labelled < 50


def test_texts_with_words_of_unwanted_ones_are_never_kept(spark):
    # The texts and the word "vile" in them are made up for this test.
    rows = [(n, f"a long and calm text about the harbour number n{n} " * 20 + ("vile" if n % 5 == 0 else ""), n % 5 > 0,
             n % 5 == 0 if n < 100 else None) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean, toxic boolean")
    assert {r.doc_id for r in resample(docs, 0.9, unwanted="toxic").where("kept").collect()} == {n for n in range(200) if n % 5}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "", False), (3, "x " * 100_000, None)],
                                 "doc_id long, text string, target boolean")
    assert [r.log_weight for r in resample(docs, 1.0).where("kept").collect()] == [0.0] * 3
    assert resample(docs, 0.0).where("kept").count() == 0
    assert resample(docs.limit(0), 0.5).count() == 0


def test_cut_is_the_value_at_that_rank(spark):
    rows = spark.range(5000).select(F.pow(F.lit(1.01), F.col("id") % 2500).alias("x"))
    values = sorted((r.x for r in rows.collect()), reverse=True)
    for count in (1, 2, 777, 4999, 5000):
        assert cut_for_top(rows, "x", count, fan_out=8) == values[count - 1]


def test_no_document_labelled_toxic_is_kept_however_few_labels_are_drawn(spark, data_root):
    folder = f"{data_root}/sf0.01"
    toxic = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").collect()}
    kept = {r.doc_id for r in quality_sample(spark, folder, max_labels=40).where("kept").collect()}
    assert toxic and kept and not toxic & kept
