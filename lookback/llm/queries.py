"""The operators of this package applied to whole tables, with compact results."""

from __future__ import annotations

import hashlib
import os
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm import (chat, decontaminate, exact_dedup, filter_audit, language, personal_data, pieces, quality_rules,
                          repeated_passages, resample, similar_sets, whitening)

PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw the quarter marked ``held_out``."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def conversation_formats(conversations: DataFrame) -> DataFrame:
    """Conversations stored by turn, formatted for training and read back: counts and digests of what they say."""
    turn = F.to_variant_object(F.struct("role", F.coalesce("text", F.lit("")).alias("text")))
    turns = chat.canonical_turns(conversations.select("conv_id", "turn", turn.alias("record")))
    turns = turns.select("conv_id", "turn", F.explode("turns").alias("t")).select("conv_id", "turn", "t.role", "t.text")
    return chat.read_conversations(chat.format_turns(turns), "conv_id", ["turn"])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    return exact_dedup.duplicate_groups(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 85 % common runs of four words."""
    return similar_sets.similar_documents(read(spark, folder, "documents"), length=4, percent=85)


@cache
def numbers(size: int) -> np.ndarray:
    return np.array([f"{n}," for n in range(size)], "S")


def joined_ids(ids: np.ndarray) -> bytes:
    """The ids as decimal numbers with commas between them."""
    return numbers(1 << int(ids.max(initial=0)).bit_length())[ids].tobytes().replace(b"\0", b"")[:-1]


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count and digests of the ids and of the decoded text of every document."""
    digest = lambda data: hashlib.sha256(data).hexdigest()
    columns = {
        "n_tokens": ("long", lambda e: len(e.ids)),
        "ids_sha256": ("string", lambda e: digest(joined_ids(e.ids))),
        "decoded_sha256": ("string", lambda e: digest(e.decoded.encode())),
        "covered_bytes": ("long", lambda e: int(e.bounds[-1] - e.bounds[0])),
    }
    return pieces.encode(read(spark, folder, "documents").select("doc_id", "text"), piece_model(), columns=columns).drop("text")


def quality_sample(spark: SparkSession, folder: str, max_labels: int = 100_000) -> DataFrame:
    """Documents drawn by how much they read like those labelled good and not toxic; none that reads toxic.

    As large a share is kept as is good among the labelled.  At most about ``max_labels`` labelled
    documents, drawn by hash, stand for good and for toxic text; none labelled toxic is kept, drawn or not.
    """
    labels = read(spark, folder, "labels").where("doc_id IS NOT NULL")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    count, share = labels.agg(F.count("*"), F.avg(good.cast("int"))).first()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * max_labels / max(count, 1)
    chosen = labels.where(drawn).groupBy("doc_id").agg(F.bool_or(good).alias("target"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    docs = read(spark, folder, "documents").join(F.broadcast(chosen), "doc_id", "left")
    return resample.resample(docs, share or 0.0, unwanted="toxic", excluded=labels.where("toxic = 1"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier place."""
    return repeated_passages.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of the patterns' spans, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.train(docs))
    place = lambda s: F.concat_ws(":", s.kind, s.start, s.end)
    base = F.filter("spans", lambda s: s.base)
    count = lambda kind: F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", place), ",").alias("spans"))


def rule_screening(spark: SparkSession, folder: str) -> DataFrame:
    """What rules on words, symbols and repeats say of every document, and whether it is kept."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.screen(docs, quality_rules.fit(docs, read(spark, folder, "labels")))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each language, in every order they could run in."""
    return filter_audit.audit(read(spark, folder, "documents"), read(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first sixteen uncorrelated components of every embedding."""
    return whitening.whiten(read(spark, folder, "embeddings"))
