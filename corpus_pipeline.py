"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents its predecessor kept and the data folder, and
returns a DataFrame that is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagelens.llm.bloom import BloomFilter
from outagelens.llm.boosted_trees import fit_quality, quality_score
from outagelens.llm.dart_minhash import near_duplicate_groups
from outagelens.llm.mixing import mix_sources, repeated, word_count
from outagelens.llm.packing import pack_pieces, token_pieces
from outagelens.llm.passage_dedup import remove_repeated_passages
from outagelens.llm.queries import GOOD_SCORE, tokenizer_definition
from outagelens.llm.storage import stored, table


def _with_own_columns(docs: DataFrame, use: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``use`` applied to ``docs``, whose further columns can't meet those that ``use`` adds, and come back as they were."""
    aside = docs.toDF(*[c if c in ("doc_id", "text", "source") else f"__own{k}" for k, c in enumerate(docs.columns)])
    return use(aside).select(aside.columns).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's labels, doesn't reject."""
    trees = fit_quality(docs.select("doc_id", "text"), table(spark, sf_dir, "labels"))
    return docs.where(quality_score(trees, F.col("text")) >= GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    gone = stored(near_duplicate_groups(docs.select("doc_id", "text")).where("not kept").select("doc_id"), "copies")
    maybe, rest = BloomFilter(gone, "doc_id").split(docs, "doc_id")
    return maybe.join(gone, "doc_id", "left_anti").select(docs.columns).union(rest)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; their length is counted anew."""
    cleaned = _with_own_columns(docs, remove_repeated_passages)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources get their shares."""
    return _with_own_columns(docs, lambda own: repeated(mix_sources(own, word_count(F.col("text")))))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents with their places in training sequences."""
    return pack_pieces(token_pieces(docs, tokenizer_definition()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_by_source),
    ("sequence packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
