"""Grouping near duplicates: Order MinHash proposes pairs, and banded alignment decides.

Texts with an equal sketch form a bucket. A bucket may hold a large share of the corpus, so its
pairs are never listed, and yet none that would change a group is passed over:

1. Exact copies are set aside; the first stands for them all.
2. Every member of a bucket is aligned with its most typical member, the pivot. A group of true
   near copies is settled by this, with a few alignments per text.
3. Members that end up with different pivots may still resemble each other. If so, they share one of
   their rarest shingles (prefix filtering, Xiao et al. 2008), and only such pairs are aligned.
4. The connected components of all links are the groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rowmill.llm.order_minhash import OrderMinHash, label_occurrences
from rowmill.llm.support.batches import apply_batch_udf
from rowmill.llm.support.frames import (
    document_key,
    doc_id_from_key,
    text_or_empty,
    unused_column_name,
    join_lookup,
    with_group_aggregates,
)
from rowmill.llm.support.pairs import compare_pairs, connected_components
from rowmill.llm.support.scratch import ScratchTables
from rowmill.llm.support.words import WordBatch, build_normalization_table

_NORMALIZATION_TABLE = build_normalization_table(rb"\S")
_HASHES = pa.list_(pa.int64())
_SIGNATURE = pa.struct({"fingerprint": pa.binary(), "sketches": _HASHES})
_WORD_BYTES = 4


def _unpack_word_hashes(content: pa.Scalar) -> np.ndarray:
    return np.frombuffer(content.as_buffer(), np.uint32)


def _compute_signatures(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each `doc` with a `fingerprint` of all its words and its MinHash `sketches`."""

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        signatures = [
            (
                xxh3_128_digest(words),
                minhash.sketches(words.astype(np.uint32)).view(np.int64),
            )
            for words in WordBatch.of(texts, _NORMALIZATION_TABLE).by_text()
        ]
        return pa.array(signatures, _SIGNATURE)

    signature = apply_batch_udf(
        compute_batch_signatures, _SIGNATURE, text_or_empty("text")
    ).alias("signature")
    return docs.select(document_key().alias("doc"), signature).select(
        "doc", "signature.*"
    )


def _compute_word_hashes(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return each `doc` in `doc_keys` with its `content`, packed as one 32-bit hash per word."""

    def pack_word_hashes(texts: pa.Array) -> pa.Array:
        word_hashes = WordBatch.of(texts, _NORMALIZATION_TABLE).by_text()
        return pa.array(
            [words.astype(np.uint32).tobytes() for words in word_hashes], pa.binary()
        )

    return (
        docs.select(document_key().alias("doc"), "text")
        .join(doc_keys.select("doc"), "doc", "left_semi")
        .select(
            "doc",
            apply_batch_udf(pack_word_hashes, pa.binary(), text_or_empty("text")).alias(
                "content"
            ),
        )
    )


def _assign_lsh_buckets(signatures: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return a row per distinct text and shared `bucket`, with its `rank` and the `pivot` rank.

    Texts in larger buckets are considered more typical and get a smaller rank.
    """
    distinct_docs = signatures.groupBy("fingerprint", "sketches").agg(
        F.min("doc").alias("doc")
    )
    members = with_group_aggregates(
        scratch.store(distinct_docs).select(
            "doc", F.explode("sketches").alias("bucket")
        ),
        ["bucket"],
        [F.count("*").alias("n_members")],
        salt_by=["doc"],
        having=F.col("n_members") > 1,
    )
    score = -F.sum("n_members").over(Window.partitionBy("doc"))
    ranked = members.select(
        "bucket", "doc", F.struct(score.alias("oddness"), "doc").alias("rank")
    )
    pivot = F.min("rank").alias("pivot")
    return with_group_aggregates(
        scratch.store(ranked), ["bucket"], [pivot], salt_by=["doc"]
    )


def _verified(
    pairs: DataFrame, contents: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    def build_matcher(partner: pa.Scalar) -> Callable[[pa.Scalar], bool]:
        is_similar = minhash.similar_to(_unpack_word_hashes(partner))
        return lambda content: is_similar(_unpack_word_hashes(content))

    return (
        compare_pairs(pairs, contents, build_matcher, pa.bool_())
        .filter("result")
        .drop("result")
    )


def _find_unresolved_docs(non_pivots: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Return the documents that share a bucket with a document from another cluster.

    The cluster key, `camp`, is the rank of the best matching pivot, or else the document's own rank.
    """
    clusters = pivot_edges.groupBy("doc").agg(F.min("pivot").alias("camp"))
    clustered = non_pivots.join(clusters, "doc", "left").select(
        "bucket", "doc", F.coalesce("camp", "rank").alias("camp")
    )
    spans_clusters = (F.min("camp") != F.max("camp")).alias("divided")
    unresolved = with_group_aggregates(
        clustered,
        ["bucket"],
        [spans_clusters],
        salt_by=["doc"],
        having=F.col("divided"),
    )
    return unresolved.select("doc", "camp").distinct()


def _select_prefix_shingles(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each `shingle` that could be the rarest one a document shares with a near duplicate.

    `n_left` counts the document's shared shingles from that one on, in rarest-first order, and is
    an upper bound on the number of matches.
    """

    def label_shingles(contents: pa.Array) -> pa.Array:
        shingles = (
            minhash.shingles(_unpack_word_hashes(content)) for content in contents
        )
        return pa.array(
            [label_occurrences(hashes).view(np.int64) for hashes in shingles], _HASHES
        )

    shingle = F.explode(
        apply_batch_udf(label_shingles, _HASHES, F.col("content"))
    ).alias("shingle")
    shared_shingles = with_group_aggregates(
        docs.select("doc", shingle),
        ["shingle"],
        [F.count("*").alias("n_holders")],
        salt_by=["doc"],
        having=F.col("n_holders") > 1,
    )
    frequency_window = Window.partitionBy("doc").orderBy(F.desc("n_holders"), "shingle")
    n_shingles = (
        (F.length("content") / _WORD_BYTES).cast("int") - minhash.shingle_words + 1
    )
    return (
        shared_shingles.select(
            "doc", "shingle", F.row_number().over(frequency_window).alias("n_left")
        )
        .join(docs.select("doc", "camp", n_shingles.alias("size")), "doc")
        .filter(
            F.col("n_left")
            >= minhash.match_share * (1 + minhash.threshold) * F.col("size")
        )
    )


def _find_cross_cluster_pairs(
    prefixes: DataFrame, minhash: OrderMinHash, scratch: ScratchTables
) -> DataFrame:
    """Return cross-cluster (`doc`, `partner`) pairs with enough remaining shingles to match."""

    def can_match(n_left: Column, size: Column, other_size: Column) -> Column:
        return n_left >= minhash.match_share * (size + other_size)

    n_left, size = F.col("n_left"), F.col("size")
    aggregates = [
        F.min("camp").alias("main_camp"),
        F.max("camp").alias("last_camp"),
        F.min(F.when(can_match(n_left, size, size), size)).alias("shortest"),
    ]
    spans_clusters = F.col("main_camp") != F.col("last_camp")
    candidates = scratch.store(
        with_group_aggregates(
            prefixes, ["shingle"], aggregates, salt_by=["doc"], having=spans_clusters
        )
        .filter(can_match(n_left, size, F.col("shortest")))
        .select(
            *prefixes.columns,
            (F.col("camp") != F.col("main_camp")).alias("is_outsider"),
        )
    )
    # Keep a shingle's main cluster on one side of the self-join to avoid pairing its own members.
    return (
        candidates.filter("is_outsider")
        .alias("a")
        .join(candidates.alias("b"), "shingle")
        .filter(F.col("a.camp") > F.col("b.camp"))
        .filter(
            can_match(F.least("a.n_left", "b.n_left"), F.col("a.size"), F.col("b.size"))
        )
        .select("a.doc", F.col("b.doc").alias("partner"))
        .distinct()
    )


def _find_duplicate_edges(
    docs: DataFrame,
    signatures: DataFrame,
    minhash: OrderMinHash,
    scratch: ScratchTables,
) -> DataFrame:
    """Return enough verified pairs of distinct texts to connect every near-duplicate group."""
    store = scratch.store
    members = store(_assign_lsh_buckets(signatures, scratch))
    contents = store(store(_compute_word_hashes(docs, members)).distinct())
    non_pivots = members.filter("rank != pivot")
    pivot_pairs = non_pivots.select(
        "doc", F.col("pivot.doc").alias("partner"), "pivot"
    ).distinct()
    pivot_edges = store(_verified(store(pivot_pairs), contents, minhash))
    unresolved = store(
        _find_unresolved_docs(non_pivots, pivot_edges).join(contents, "doc")
    )
    cross_pairs = _find_cross_cluster_pairs(
        store(_select_prefix_shingles(unresolved, minhash)), minhash, scratch
    )
    return pivot_edges.drop("pivot").union(
        store(_verified(store(cross_pairs), contents, minhash))
    )


def _find_duplicates(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return a materialized table mapping each duplicate `doc` to `root`, the first in its group."""
    with ScratchTables(docs.sparkSession, "near_duplicates") as scratch:
        signatures = scratch.store(_compute_signatures(docs, minhash))
        near_duplicates = connected_components(
            _find_duplicate_edges(docs, signatures, minhash, scratch), scratch
        )
        exact_duplicates = (
            with_group_aggregates(
                signatures.select("doc", "fingerprint"),
                ["fingerprint"],
                [F.min("doc").alias("original"), F.count("*").alias("n")],
                salt_by=["doc"],
                having=F.col("n") > 1,
            )
            .filter("doc != original")
            .join(
                near_duplicates.withColumnRenamed("doc", "original"), "original", "left"
            )
            .select("doc", F.coalesce("root", "original"))
        )
        return scratch.keep(near_duplicates.union(exact_duplicates.distinct()))


def group_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add `class_id`, the smallest `doc_id` in a document's group, and `is_duplicate`.

    A group is a connected component of near duplicates; all but its first document are flagged as
    duplicates. Words are split on ASCII whitespace, and A-Z is lowercased.

    A text shorter than one shingle is grouped only with texts that have the same words. Null and
    blank texts have no words, so they form one group. A null `doc_id` sorts last, and different
    texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result.
    """

    def build_result_fields(match: Column) -> Column:
        class_id = F.coalesce(
            doc_id_from_key(match["root"]), F.col("doc_id").cast("bigint")
        )
        return F.struct(
            class_id.alias("class_id"), match.isNotNull().alias("is_duplicate")
        )

    return join_lookup(
        docs, document_key(), _find_duplicates(docs, minhash), build_result_fields
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row for the first document in each group, as defined by `group_near_duplicates`."""
    join_key = unused_column_name(docs)
    duplicates = _find_duplicates(docs, minhash).select(F.col("doc").alias(join_key))
    distinct_docs = docs.withColumn(join_key, document_key()).dropDuplicates([join_key])
    return distinct_docs.join(duplicates, join_key, "left_anti").drop(join_key)
