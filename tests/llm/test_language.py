from pyspark.sql import functions as F

from corpus_pipeline import known_language
from lookback.llm import language


def test_held_out_documents_are_recognised(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs.where(held), language.train(docs.where(~held)))
    rows = found.where("lang_pred <> 'und'").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.min("score"),
                                                 F.max("score")).first()
    assert rows[0] > 0.97 and 0 < rows[1] <= rows[2] <= 1


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame([(None, "a", 1), ("", "b", 2), ("12 !?", "a", 3), ("the " * 200_000, "a", 4), ("der", "b", 5)],
                                 "text string, lang string, score int")
    found = language.identify(docs, language.train(docs)).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "a", "b"]
    assert found[0].score == 0.0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.identify(docs, language.train(unlabelled)).collect()} == {"und"}
    assert language.identify(docs.limit(0), language.train(docs.limit(0))).count() == 0


def test_without_named_languages_every_text_with_a_letter_stays(spark):
    docs = spark.createDataFrame([(1, "the boat", None), (2, "12 !?", None), (3, None, None), (4, "\u043b\u043e\u0434\u043a\u0430", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == {1, 4}


def test_only_texts_in_no_named_language_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    foreign = spark.createDataFrame([(-1, "\u041b\u043e\u0434\u043a\u0430 \u0443\u0448\u043b\u0430 \u0443\u0442\u0440\u043e\u043c", None)], docs.schema)
    kept = known_language(spark, docs.union(foreign), "")
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
