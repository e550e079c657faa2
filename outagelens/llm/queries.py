"""The text operators applied to the tables of a data folder, each over all its rows.

Every function takes the session and a folder with ``<table>.parquet`` files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outagelens.llm.boosted_trees import fit_quality, quality_score
from outagelens.llm.dart_minhash import near_duplicate_groups
from outagelens.llm.fill_in_middle import move_middles, restored_text
from outagelens.llm.grid_order_join import near_duplicate_vectors
from outagelens.llm.host_rules import judge_by_host
from outagelens.llm.lexical_index import build_index, search
from outagelens.llm.license_scan import scan_licenses
from outagelens.llm.mixing import mix_sources, word_count
from outagelens.llm.packing import pack_pieces, token_pieces
from outagelens.llm.page_wrappers import extract_articles
from outagelens.llm.passage_dedup import remove_repeated_passages
from outagelens.llm.storage import table
from outagelens.llm.toxicity import fit_toxicity, toxicity_score
from outagelens.llm.url_rules import judge_urls

GOOD_SCORE = 0.3
TOXIC_SCORE = 0.7

URL_RULES = "VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')"

#: What ``url_verdicts`` returns where no host or path is null, for engines that read ``pages`` as a view.
URL_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
  SELECT page_id,
    coalesce(lower(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's')), '') AS host,
    coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages
), best AS (
  SELECT page_id, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
    arg_max(verdict, length(rule_host || rule_path)) AS verdict
  FROM parts JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
  GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN best USING (page_id)
"""


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id's text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier, with the spans removed."""
    return remove_repeated_passages(table(spark, sf_dir, "documents").select("doc_id", "text"))


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_articles(table(spark, sf_dir, "pages"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, from labels of four fifths of the labelled ones."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held = in_fold("doc_id", 5, 0)
    trees = fit_quality(docs.select("doc_id", "text"), labels.where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), quality_score(trees, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate vectors of each label."""
    return near_duplicate_vectors(table(spark, sf_dir, "embeddings"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether listed hosts and paths allow or block each page; unlisted pages are allowed."""
    rules = spark.sql(f"SELECT * FROM {URL_RULES} AS rules(host, path, verdict)")
    return judge_urls(table(spark, sf_dir, "pages"), rules)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(docs, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that are copies or near copies, and the one kept of each."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_pieces(token_pieces(table(spark, sf_dir, "documents"), tokenizer_definition()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of two thirds of the labelled ones."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held = in_fold("doc_id", 3, 1)
    weights = fit_toxicity(docs.select("doc_id", "text"), labels.where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), toxicity_score(weights, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and verdicts of the quality rules for each document."""
    return judge_by_host(table(spark, sf_dir, "documents"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices found in each document."""
    return scan_licenses(table(spark, sf_dir, "documents"))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(build_index(table(spark, sf_dir, "documents")), table(spark, sf_dir, "benchmark"), k=20)


def middles_moved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document became a fill-in-the-middle text, with digests of that text and of the one rebuilt from it."""
    moved = move_middles(table(spark, sf_dir, "documents").select("doc_id", "text"))
    digest = {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restored_text(), 256)}
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *[c.alias(k) for k, c in digest.items()])
