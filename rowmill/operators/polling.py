"""As-of joins that reconstruct the state of a step's table at each poll.

Polls are unioned with their step's log and resolved with running aggregates, so the cost is
proportional to the sum of polls and rows rather than their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.numbers import div
from rowmill.functions.times import format_previous_timestamp, format_timestamp
from rowmill.operators.barrier import with_pushdown_barrier
from rowmill.operators.skew import lookup
from rowmill.operators.timeline import Timeline, last_before, sum_before
from rowmill.operators.timepairs import filter_timestamped_ticks
from rowmill.settings import get_task_count

# Number of consecutive polls of a step that share a salt, and so one copy of their matched row.
_POLLS_PER_SALT = 1000


def _merged(polls: DataFrame, log: DataFrame, time: str, row_id: str) -> Timeline:
    """Union polls and log rows into a timeline where polls sort last on equal timestamps."""
    poll_events = polls.withColumnsRenamed({"polled_at": "at", "poll_id": "id"})
    log_events = log.withColumnsRenamed({time: "at", row_id: "id"})
    events = poll_events.withColumn("is_poll", F.lit(True)).unionByName(
        log_events.withColumn("is_poll", F.lit(False)), allowMissingColumns=True
    )
    return Timeline.of(events, ["at", "is_poll", "id"])


def count_visible_ticks(polls: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count arrived ticks per poll (total and since the last poll), with the latest time pair."""
    is_poll = F.col("is_poll")
    n_visible = F.col("n_visible")
    timeline = (
        _merged(
            polls.drop("wanted_columns"),
            filter_timestamped_ticks(ticks),
            "arrived_at",
            "tick_id",
        )
        .scan(n_visible=sum_before(~is_poll), newest=last_before(F.col("ticked_at")))
        .scan(
            n_seen=last_before(F.when(is_poll, n_visible)),
            second_newest=last_before(F.when(~is_poll, F.col("newest"))),
        )
    )
    return timeline.rows.filter(is_poll).select(
        F.col("id").alias("poll_id"),
        "step_id",
        n_visible,
        (n_visible - F.zeroifnull("n_seen")).alias("n_new"),
        format_timestamp(F.col("newest")).alias("cur_time"),
        F.when(n_visible > 0, format_previous_timestamp(F.col("second_newest"))).alias(
            "prev_time"
        ),
    )


def _join_cells(poll_matches: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Join `cells` to each poll on `raw_id`, salting rows that match many polls.

    Polls that match the same row are consecutive, so the salt is derived from `poll_no`.
    Unmatched polls have no cells to replicate and are distributed evenly by hash.
    """
    bucket = F.when(F.isnull("raw_id"), F.xxhash64("poll_id")).otherwise(
        div(F.col("poll_no"), _POLLS_PER_SALT)
    )
    salt = F.pmod(bucket, F.lit(get_task_count(poll_matches.sparkSession)))
    salted = (
        poll_matches.withColumn("salt", salt)
        .drop("poll_no")
        .repartition("raw_id", "salt")
    )
    row_salts = (
        with_pushdown_barrier(salted)
        .groupBy("raw_id")
        .agg(F.collect_set("salt").alias("salts"))
    )
    cells = (
        lookup(
            raw_rows.select("raw_id", "cells"),
            row_salts,
            salt_by="raw_id",
            on=["raw_id"],
        )
        .dropDuplicates(["raw_id"])
        .select("raw_id", F.explode("salts").alias("salt"), "cells")
    )
    return salted.join(cells, ["raw_id", "salt"], "left")


def get_latest_rows_per_poll(polls: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Return the step's latest row as of each poll, projected to `wanted_columns`.

    Only IDs and timestamps are sorted; cells are joined afterwards for the matched rows.
    """
    row_id = F.when(~F.col("is_poll"), F.col("id"))
    poll_matches = (
        _merged(polls, raw_rows.drop("cells"), "emitted_at", "raw_id")
        .scan(raw_id=last_before(row_id), poll_no=sum_before(F.col("is_poll")))
        .rows.filter("is_poll")
        .select(
            F.col("id").alias("poll_id"),
            "step_id",
            "poll_no",
            "raw_id",
            "wanted_columns",
        )
    )
    cells = F.col("cells")
    names = F.coalesce("wanted_columns", F.sort_array(F.map_keys(cells)), F.array())
    return (
        _join_cells(poll_matches, raw_rows)
        .withColumn("cell_names", F.when(F.isnotnull("raw_id"), names))
        .select(
            "poll_id",
            "step_id",
            "raw_id",
            "cell_names",
            F.transform("cell_names", lambda name: cells[name]).alias("cell_values"),
        )
    )
