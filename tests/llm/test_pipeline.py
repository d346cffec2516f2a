"""Each cleaning stage on documents with nulls, repeated rows and columns that clash with its own."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    text = lambda n: " ".join(f"the {a}{n} and {b}{n}" for a in "boat harbour rope anchor".split() for b in "wind wave".split())
    item = "what colour is the third lamp on the long pier at night"
    docs = [(1, text(1), "en"), (2, text(2), None), (3, text(1) + " ", "en"), (4, text(4) + " so it is", "en"), (5, text(4) + " so it was", "en"),
            (6, text(6) + " " + item, "en"), (7, None, None), (8, "12 34", None), (2, text(2), None), (9, text(9), "en")]
    rows = [(*d, "own", 0.25, 7, "x") for d in docs]
    schema = "doc_id long, text string, lang string, row string, score double, component_id int, lang_pred string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == [2, 3, 4, 9]
    assert {(r.row, r.score, r.component_id, r.lang_pred) for r in found} == {("own", 0.25, 7, "x")}
