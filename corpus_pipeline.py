"""A corpus cleaned for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and writes what it
keeps, so that a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm import decontaminate, exact_dedup, language, pieces, similar_sets
from lookback.llm.queries import piece_model, read
from lookback.session import materialize


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` read from files, and the name of a new column that tells apart rows with one ``doc_id`` and sorts by it first."""
    name = "row"
    while name in docs.columns:
        name += "_"
    place = docs.metadataColumn("_metadata")
    return docs.withColumn(name, F.struct("doc_id", place["file_name"].alias("file_name"), place["row_index"].alias("row_index"))), name


def without(docs: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """The numbered ``docs`` whose ``row`` is not in ``dropped``."""
    return docs.join(dropped.select(row), row, "left_anti").drop(row)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str, least: float = 0.05) -> DataFrame:
    """Documents in one of the languages that ``docs`` names.

    Those without a letter go, null and empty texts among them, and those that show less than the share ``least``
    of the evidence for a language that a typical text has.  Texts in two of the languages stay.  Where no language
    is named, every document with a letter stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    renamed = docs.toDF(*(f"doc_{name}" for name in docs.columns))
    found = language.identify(renamed, model, text="doc_text")
    found = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("evidence") >= least))
    return found.select(*(F.col(f"doc_{name}").alias(name) for name in docs.columns))


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of those with equal text but for white space; null and empty texts are equal."""
    rows, row = numbered(docs)
    return without(rows, exact_dedup.duplicate_groups(rows, id=row).where("NOT kept"), row)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.  Texts without words all stay."""
    rows, row = numbered(docs)
    return without(rows, similar_sets.similar_documents(rows, id=row).where(F.col(row) != F.col("component_id")), row)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; repeated rows go or stay together."""
    rows, row = numbered(docs)
    return without(rows, decontaminate.contained_items(rows, read(spark, sf_dir, "benchmark"), id=row), row)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids and the place of each piece in the text."""
    return pieces.encode(docs, piece_model())


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal),
    ("near duplicates", one_of_similar),
    ("benchmark leaks", without_benchmarks),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
