"""Spreading trust and distrust over the links between hosts, with built-in expressions only.

Good sites seldom link to bad ones. So trust flows along links from trusted seeds (TrustRank,
Gyöngyi et al. 2004), and distrust flows against them from blocked seeds (Krishnan and Raj 2006).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm.support.frames import with_group_aggregates
from rowmill.llm.support.scratch import ScratchTables
from rowmill.settings import SLICE_ROWS

# Both walks run in the same joins, told apart by `trusted`.
_NODE_KEY = ("trusted", "host")
_ITERATIONS_PER_CHECKPOINT = 4


def _build_transitions(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """The `share` of its score that a node passes to each `target`; a hub's rows are salted."""
    has_weight = (F.col("weight") > 0) & (F.col("weight") < math.inf)
    links = scratch.store(
        edges.filter((F.col("source") != F.col("target")) & has_weight)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    steps = F.stack(
        F.lit(2), F.lit(True), "source", "target", F.lit(False), "target", "source"
    )
    n_salts = F.ceil(F.count("*") / SLICE_ROWS.of(edges.sparkSession))
    return with_group_aggregates(
        links.select(steps.alias(*_NODE_KEY, "target"), "weight"),
        _NODE_KEY,
        [F.sum("weight").alias("total"), n_salts.alias("n_salts")],
        salt_by=["target"],
    ).select(
        *_NODE_KEY,
        "target",
        (F.col("weight") / F.col("total")).alias("share"),
        F.pmod(F.xxhash64("target"), "n_salts").alias("salt"),
        "n_salts",
    )


def _sum_scores(rows: DataFrame, more: DataFrame) -> DataFrame:
    by_node = rows.unionByName(more, allowMissingColumns=True).groupBy(*_NODE_KEY)
    return by_node.agg(F.sum("score").alias("score"), F.max("n_salts").alias("n_salts"))


def _scale_scores(scores: DataFrame, factor: float) -> DataFrame:
    return scores.withColumn("score", factor * F.col("score"))


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """The `score` that each link brings to the node at its end."""
    each_salt = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt")
    brought = (F.col("score") * F.col("share")).alias("score")
    return (
        scores.filter(F.col("score") > 0)
        .select(*_NODE_KEY, "score", each_salt)
        .join(transitions, [*_NODE_KEY, "salt"])
        .select("trusted", F.col("target").alias("host"), brought)
    )


def _personalised_page_rank(
    transitions: DataFrame,
    seeds: DataFrame,
    damping: float,
    tolerance: float,
    scratch: ScratchTables,
) -> DataFrame:
    """The `score` of each node, by power iteration from that of the seeds.

    The error starts at 2 at most, and every round shrinks it by `damping` or more. That limits the
    rounds on any graph, and lets the change between two tables bound the error that is left.
    """
    scores = scratch.store(
        _sum_scores(seeds, transitions.select(*_NODE_KEY, "n_salts"))
    )
    restarts = _scale_scores(scores, 1 - damping)
    shrinkage = damping**_ITERATIONS_PER_CHECKPOINT
    for _ in range(math.ceil(math.log(tolerance / 2, shrinkage))):
        before = scores
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            scores = _sum_scores(
                restarts, _propagate_scores(_scale_scores(scores, damping), transitions)
            )
        scores = scratch.store(scores)
        change = (
            _sum_scores(scores, _scale_scores(before, -1))
            .agg(F.sum(F.abs("score")))
            .first()[0]
            or 0
        )
        if change * shrinkage / (1 - shrinkage) <= tolerance:
            break
    return scores


def compute_host_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 0.001,
    max_ratio: float = 3.0,
    min_distrust: float = 0.1,
) -> DataFrame:
    """A stored table of each `host` with its `trust`, its `distrust` and whether it is `blocked`.

    `edges` has a `source` host, a `target` host and a `weight`; `seeds` has a `host` and whether it
    is `trusted` or, if false, blocked. Both scores are personalised PageRank, with errors that add
    up to at most `tolerance` over all hosts. What reaches a host without onward links stops there.

    A seed keeps its own verdict. Another host is blocked if its distrust is over `max_ratio` times
    its trust, and at least `min_distrust` times what a blocked seed starts with.

    Self-links, rows with a null and weights that are not positive and finite are ignored. Repeated
    edges add up, and a host that is seeded both ways is blocked.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError(
            f"damping and tolerance must be between 0 and 1: {damping}, {tolerance}"
        )
    with ScratchTables(edges.sparkSession, "host_reputation") as scratch:
        seeds = seeds.select(*_NODE_KEY).dropna()
        seeds = scratch.store(
            seeds.groupBy("host").agg(F.min("trusted").alias("trusted"))
        )
        transitions = scratch.store(_build_transitions(edges, scratch))
        counts = seeds.agg(F.count_if("trusted"), F.count_if(~F.col("trusted"))).first()
        of_trusted, of_blocked = (1 / max(count, 1) for count in counts)
        start = seeds.withColumn(
            "score", F.when(seeds.trusted, of_trusted).otherwise(of_blocked)
        )
        scores = _personalised_page_rank(
            transitions, start, damping, tolerance, scratch
        )
        floor = min_distrust * (1 - damping) * of_blocked
        is_suspect = (F.col("distrust") > max_ratio * F.col("trust")) & (
            F.col("distrust") >= floor
        )
        return scratch.keep(
            scores.groupBy("host")
            .agg(
                F.max(F.when(F.col("trusted"), F.col("score"))).alias("trust"),
                F.max(F.when(~F.col("trusted"), F.col("score"))).alias("distrust"),
            )
            .fillna(0.0)
            .join(seeds, "host", "left")
            .withColumn("blocked", F.coalesce(~F.col("trusted"), is_suspect))
            .drop("trusted")
        )
