"""Remove blocks of lines that duplicate an earlier document, using patience diff."""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rowmill.llm.alignment import Block, PatienceDiff
from rowmill.llm.support.batches import apply_row_udf
from rowmill.llm.support.frames import (
    document_key,
    doc_id_from_key,
    text_or_empty,
    with_group_aggregates,
)
from rowmill.llm.support.pairs import compare_pairs
from rowmill.llm.support.scratch import ScratchTables
from rowmill.llm.support.units import (
    SPAN_FIELDS,
    find_removable_runs,
    unit_spans,
    with_spans_removed,
)
from rowmill.settings import get_task_count

_OUTLINE = pa.struct({"hashes": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32())})
_SEEDS = pa.list_(pa.struct({"seed": pa.int64(), "line_nos": pa.list_(pa.int32())}))
_BLOCKS = pa.list_(
    pa.struct(dict.fromkeys(["first", "partners_first", "n_lines"], pa.int32()))
)
_SPAN = pa.struct(SPAN_FIELDS | {"source_id": pa.int64()})

# Each pass multiplies the lookback over documents sharing a seed by this factor.
_PASS_GROWTH_FACTOR = 16
# A document's candidate matches are distributed across tasks in slices of this size.
_DOCS_PER_SLICE = 256


def _build_outline(text: str) -> tuple[list[int], list[int]]:
    lines = [text[start:end].strip() for start, end in unit_spans(text, "line")]
    return [xxh3_64_intdigest(line.encode()) - 2**63 for line in lines], list(
        map(len, lines)
    )


def _upweight_boilerplate(
    outlines: DataFrame, min_chars: int, rare_holders: int
) -> DataFrame:
    """Set the length of short lines found in more than `rare_holders` documents to `min_chars`."""
    short_lines = (
        outlines.select(
            "doc", F.posexplode(F.arrays_zip("content.hashes", "content.lengths"))
        )
        .filter(F.col("col.lengths") < min_chars)
        .groupBy("doc", F.col("col.hashes").alias("line"))
        .agg(F.collect_list("pos").alias("line_nos"))
    )
    doc_count = F.count("*").alias("n_holders")
    is_frequent = F.col("n_holders") > rare_holders
    boilerplate = (
        with_group_aggregates(
            short_lines, ["line"], [doc_count], salt_by=["doc"], having=is_frequent
        )
        .groupBy("doc")
        .agg(F.flatten(F.collect_list("line_nos")).alias("line_nos"))
    )

    def upweight_lengths(lengths: list[int], line_nos: list[int] | None) -> list[int]:
        for line_no in line_nos or ():
            lengths[line_no] = min_chars
        return lengths

    lengths = apply_row_udf(
        upweight_lengths,
        pa.list_(pa.int32()),
        F.col("content.lengths"),
        F.col("line_nos"),
    )
    return outlines.join(boilerplate, "doc", "left").select(
        "doc", F.col("content").withField("lengths", lengths).alias("content"), "part"
    )


def _seeds(
    hashes: list[int], lengths: list[int], min_chars: int
) -> list[tuple[int, list[int]]]:
    """Return a document's seed hashes, each with its line numbers.

    A seed is the shortest run of lines with at least `min_chars` characters that starts or ends at
    a given line. Any block long enough to remove is covered by the seeds it contains, so a line
    only needs to be compared with documents that share one of its seeds.
    """
    offsets = [0, *accumulate(lengths)]
    line_nos_by_seed = defaultdict(list)
    for line_no, length in enumerate(lengths):
        if length >= min_chars:
            line_nos_by_seed[hashes[line_no]].append(line_no)
            continue
        forward = line_no, bisect_left(offsets, offsets[line_no] + min_chars)
        backward = (
            bisect_right(offsets, offsets[line_no + 1] - min_chars) - 1,
            line_no + 1,
        )
        for start, end in (forward, backward):
            if start >= 0 and end <= len(hashes):
                seed = (
                    xxh3_64_intdigest(array("q", hashes[start:end]).tobytes()) - 2**63
                )
                line_nos_by_seed[seed] += (
                    k for k in range(start, end) if lengths[k] < min_chars
                )
    return [(seed, list(set(line_nos))) for seed, line_nos in line_nos_by_seed.items()]


def _rank_docs_by_seed(
    outlines: DataFrame, min_chars: int, scratch: ScratchTables
) -> DataFrame:
    """Rank the documents that share each `seed`.

    Each row has a document (`holder`), its zero-based `rank` and the seed's `first` document.
    Documents are numbered within each range partition (`part`) and offset by the counts of earlier
    partitions. This avoids skew, as no single task receives all documents for a frequent seed.
    """
    content_cols = F.col("content.hashes"), F.col("content.lengths")
    seeds = apply_row_udf(partial(_seeds, min_chars=min_chars), _SEEDS, *content_cols)
    doc_info = F.struct("doc", F.size("content.hashes").alias("n_lines")).alias(
        "holder"
    )
    doc_seeds = scratch.store(outlines.select("part", doc_info, F.inline(seeds)))
    running_window = Window.partitionBy("seed").orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = (
        doc_seeds.groupBy("seed", "part")
        .agg(F.count("*").alias("n"), F.min("holder").alias("first"))
        .select(
            "seed",
            "part",
            (F.sum("n").over(running_window) - F.col("n")).alias("n_before"),
            F.sum("n").over(full_window).alias("n_holders"),
            F.first("first").over(full_window).alias("first"),
        )
        .filter(F.col("n_holders") > 1)
    )
    local_rank = F.row_number().over(
        Window.partitionBy("seed", "part").orderBy("holder")
    )
    return doc_seeds.join(partition_offsets, ["seed", "part"]).select(
        "seed",
        "holder",
        "line_nos",
        "first",
        (F.col("n_before") + local_rank - 1).alias("rank"),
    )


def _find_earlier_candidates(
    query_docs: DataFrame, ranked_docs: DataFrame, prev_lookback: int, lookback: int
) -> DataFrame:
    """Pair each `holder` with `earlier` documents at a rank distance in (prev_lookback, lookback]."""
    min_rank = F.greatest(F.col("rank") - lookback, F.lit(0))
    max_rank = F.col("rank") - prev_lookback - 1
    starts = F.sequence(min_rank, max_rank, F.lit(_DOCS_PER_SLICE))
    slices = query_docs.select(
        "seed", "holder", "rank", F.explode(starts).alias("start")
    )
    if lookback - prev_lookback > 1:
        slices = slices.repartition(
            get_task_count(query_docs.sparkSession), *slices.columns
        ).distinct()
    ranks = F.sequence("start", F.least(F.col("start") + _DOCS_PER_SLICE - 1, max_rank))
    return (
        slices.select("seed", "holder", F.explode(ranks).alias("rank"))
        .join(
            ranked_docs.select("seed", "rank", F.col("holder").alias("earlier")),
            ["seed", "rank"],
        )
        .select("holder", "earlier")
    )


def _build_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Convert (`holder`, `earlier`) candidates to distinct (`doc`, `partner`) pairs.

    The document with more lines is the `partner`, so comparison cost scales with the shorter `doc`.
    """
    later, earlier = F.col("holder"), F.col("earlier")
    is_shorter = later["n_lines"] <= earlier["n_lines"]
    return candidates.select(
        F.when(is_shorter, later).otherwise(earlier)["doc"].alias("doc"),
        F.when(is_shorter, earlier).otherwise(later)["doc"].alias("partner"),
    ).distinct()


def _make_block_matcher(
    partner: pa.Scalar, min_chars: int
) -> Callable[[pa.Scalar], list[Block]]:
    diff = PatienceDiff(partner["hashes"].values.to_numpy().tolist())

    def find_shared_blocks(outline: pa.Scalar) -> list[Block]:
        lengths = outline["lengths"].values.to_numpy()
        blocks = diff.blocks(outline["hashes"].values.to_numpy().tolist())
        return [
            (i, j, n) for i, j, n in blocks if lengths[i : i + n].sum() >= min_chars
        ]

    return find_shared_blocks


def _explode_copied_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per `line_no` of the later `doc`, with the lowest `source_id`."""
    is_later = F.col("doc") > F.col("partner")
    first_line = F.when(is_later, F.col("first")).otherwise(F.col("partners_first"))
    return (
        blocks.select(
            F.greatest("doc", "partner").alias("doc"),
            F.explode(F.sequence(first_line, first_line + F.col("n_lines") - 1)).alias(
                "line_no"
            ),
            doc_id_from_key(F.least("doc", "partner")).alias("source_id"),
        )
        .groupBy("doc", "line_no")
        .agg(F.min("source_id").alias("source_id"))
    )


def _find_copied_lines_by_pass(
    outlines: DataFrame, min_chars: int, rare_holders: int, scratch: ScratchTables
) -> Iterator[DataFrame]:
    """Yield each pass's copied lines until every line is matched or has no candidates left."""
    ranked_docs = scratch.store(_rank_docs_by_seed(outlines, min_chars, scratch))
    contents = outlines.drop("part")
    make_matcher = partial(_make_block_matcher, min_chars=min_chars)
    later_docs = ranked_docs.filter(F.col("rank") > 0)
    lookback = 1
    candidates = _find_earlier_candidates(later_docs, ranked_docs, 0, lookback).union(
        later_docs.select("holder", "first")
    )
    line_no = F.explode("line_nos").alias("line_no")
    unmatched_lines = later_docs.select("seed", "holder", "rank", "holder.doc", line_no)
    while True:
        pairs = scratch.store(_build_candidate_pairs(candidates))
        blocks = compare_pairs(pairs, contents, make_matcher, _BLOCKS).select(
            "*", F.inline("result")
        )
        copied_lines = scratch.store(_explode_copied_lines(blocks))
        yield copied_lines
        pending_lines = unmatched_lines.filter(F.col("rank") > lookback)
        unmatched_lines = scratch.store(
            pending_lines.join(copied_lines, ["doc", "line_no"], "left_anti")
        )
        if unmatched_lines.isEmpty():
            return
        prev_lookback = lookback
        lookback = max(lookback * _PASS_GROWTH_FACTOR, rare_holders)
        candidates = _find_earlier_candidates(
            unmatched_lines, ranked_docs, prev_lookback, lookback
        )


def _build_removal_spans(text: str, found: dict) -> list[tuple]:
    source_ids = {line["line_no"]: line["source_id"] for line in found["copied"]}
    runs = find_removable_runs(text, "line", lambda line_no: line_no in source_ids)
    return [(start, end, source_ids[first_line]) for start, end, first_line in runs]


def remove_copied_blocks(
    docs: DataFrame, *, min_chars: int = 20, rare_holders: int = 50
) -> DataFrame:
    """Align documents that share lines and remove their common blocks from the later document.

    Removes the same text as aligning every document with every earlier one. For each of its lines,
    a document is aligned with the first and the nearest earlier document containing that line. If
    the line is still unmatched, the lookback grows to `rare_holders` documents and keeps growing
    until the line matches or no candidates remain. Short lines are only compared with documents
    that have the same neighbouring lines. As a result, only lines that align with few or no
    candidates require a comparison with every candidate.

    A block is a run of lines that are consecutive in both documents, ignoring blank lines and
    leading or trailing whitespace. It is removed if it has at least `min_chars` characters or
    contains a line found in more than `rare_holders` documents, which indicates boilerplate rather
    than a chance match. Documents are ordered by `doc_id`. The first document containing a line
    always keeps it, and lines are not deduplicated within a document.

    Replaces `text` with the remaining text. `removed_spans` contains the `start` and `end` of each
    removed span in code points of the original text, plus the `source_id` of the document its first
    line was aligned with. `n_removed_chars` is the total length of these spans.

    Null and blank texts are unchanged. A null `doc_id` sorts last, and different texts with the
    same ID are ordered by hash. Rows with the same ID and text are treated as one document and get
    the same result.

    Alignment uses 64-bit line hashes; the texts are shuffled once, to join with the lines to remove.
    """
    outline = apply_row_udf(_build_outline, _OUTLINE, text_or_empty("text"))
    with ScratchTables(docs.sparkSession, "copied_blocks") as scratch:
        outlines = docs.select(document_key().alias("doc"), outline.alias("content"))
        range_partitioned = outlines.distinct().repartitionByRange(
            get_task_count(docs.sparkSession), "doc"
        )
        outlines = scratch.store(
            range_partitioned.withColumn("part", F.spark_partition_id())
        )
        outlines = scratch.store(
            _upweight_boilerplate(outlines, min_chars, rare_holders)
        )
        pass_results = _find_copied_lines_by_pass(
            outlines, min_chars, rare_holders, scratch
        )
        copied_lines = scratch.keep(
            reduce(DataFrame.union, pass_results)
            .groupBy("doc", "line_no")
            .agg(F.min("source_id").alias("source_id"))
            .groupBy("doc")
            .agg(F.collect_list(F.struct("line_no", "source_id")).alias("copied"))
        )
    return with_spans_removed(
        docs, copied_lines, F.isnotnull, _build_removal_spans, _SPAN
    )
