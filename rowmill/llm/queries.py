"""Queries that run each corpus operator on a full table with its default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.llm.copied_blocks import remove_copied_blocks
from rowmill.llm.decontamination import mark_contamination
from rowmill.llm.inputs import read_and_repartition, read_table, read_tokenizer
from rowmill.llm.language import identify_language, train_language_model
from rowmill.llm.main_text import extract_main_text, learn_weights
from rowmill.llm.near_duplicates import group_near_duplicates
from rowmill.llm.quality import evaluate_quality, learn_references
from rowmill.llm.repeated_passages import remove_repeated_passages
from rowmill.llm.tokens import encode_and_decode

# DuckDB SQL equivalent of `benchmark_contamination`.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, text_no, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS text_no FROM texts)
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
), item_windows AS (
    SELECT id AS item_id, run FROM ahead WHERE is_item AND len(run) = least(n_words, 13)
), hits AS (
    SELECT d.id, w.item_id::VARCHAR AS item_id, unnest(range(d.place, d.place + width)) AS place
    FROM ahead d, (SELECT DISTINCT len(run) AS width FROM item_windows), item_windows w
    WHERE NOT d.is_item AND len(w.run) = width AND d.run[1:width] = w.run
), by_document AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(h.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * h.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN by_document h USING (id) WHERE NOT is_item
"""


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_and_repartition(spark, data_dir, "documents").select("doc_id", "text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the id of its group of near duplicates."""
    return group_near_duplicates(_texts(spark, data_dir)).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using corpus-wide references."""
    references = learn_references(read_and_repartition(spark, data_dir, "documents"))
    return evaluate_quality(_texts(spark, data_dir), references).drop("text")


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    tokenized = encode_and_decode(
        _texts(spark, data_dir), read_tokenizer(tokenizer_dir)
    )
    return tokenized.drop("text", "token_ids")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus and report the removed spans per document."""
    return remove_repeated_passages(_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_and_repartition(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.coalesce(is_held_out, F.lit(False)))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word overlap with the benchmark and the items it matches."""
    marked = mark_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def without_copied_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks that align with an earlier document and report the removed spans."""
    return remove_copied_blocks(_texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_and_repartition(spark, data_dir, "pages")
    return extract_main_text(pages, learn_weights(pages)).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
