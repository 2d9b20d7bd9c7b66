"""Pairwise document comparison and clustering by connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowmill.llm.support.batches import ship_package
from rowmill.llm.support.scratch import ScratchTables
from rowmill.settings import get_task_count


def compare_pairs(
    pairs: DataFrame,
    contents: DataFrame,
    make_comparator: Callable[[pa.Scalar], Callable[[pa.Scalar], Any]],
    result_type: pa.DataType,
) -> DataFrame:
    """Compare the contents of each (`doc`, `partner`) pair and add a `result` column.

    `contents` has one `content` per `doc`. `make_comparator` takes a partner's content and returns
    a function that compares a document's content to it. Pairs are salted to spread partners with
    many documents across all tasks. Each task receives the partner's content once, then streams
    its documents through the comparator.
    """
    spark = pairs.sparkSession
    ship_package(spark)
    salted = pairs.withColumn(
        "salt", F.pmod(F.xxhash64("doc"), F.lit(get_task_count(spark)))
    )
    partners = salted.select("partner", "salt").distinct()
    sorted_df = (
        salted.join(contents, "doc")
        .unionByName(
            partners.join(contents.withColumnRenamed("doc", "partner"), "partner"),
            allowMissingColumns=True,
        )
        .repartition("partner", "salt")
        .sortWithinPartitions("partner", "salt", F.col("doc").isNotNull())
    )
    columns = pairs.columns

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_mask, results = batch["doc"].is_valid(), []
            for is_pair, content in zip(pair_mask.to_pylist(), batch["content"]):
                if not is_pair:
                    comparator = make_comparator(content)
                else:
                    results.append(comparator(content))
            pair_batch = batch.select(columns).filter(pair_mask)
            yield pair_batch.append_column("result", pa.array(results, result_type))

    result_col = F.lit(None).cast(from_arrow_type(result_type)).alias("result")
    return sorted_df.mapInArrow(
        compare_partition, sorted_df.select(*columns, result_col).schema
    )


def connected_components(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each `doc` to its `root`, the smallest node in its connected component.

    `links` holds edges between `doc` and `partner`. Roots do not get a row of their own.

    Implements connect, shortcut and alter from Liu and Tarjan (2019). In each iteration, a node
    picks its smallest neighbor as its parent. The parent edge is redirected to the grandparent, and
    all other edges to the parents of their endpoints. The edge count never grows, and path lengths
    halve each iteration. High-degree nodes only go through a partial aggregation and joins that
    adaptive query execution (AQE) can split.
    """
    endpoints = F.col("doc"), F.col("partner")
    edges = links.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = edges.where("high != low")
    while True:
        parents = scratch.store(
            edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        )
        high_parent = F.col("high_parent")
        low_parent = F.coalesce("low_parent", "low")
        new_endpoints = (
            F.when(high_parent == F.col("low"), F.col("high")).otherwise(high_parent),
            low_parent,
        )
        edges = scratch.store(
            edges.join(parents, "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .groupBy(
                F.greatest(*new_endpoints).alias("high"),
                F.least(*new_endpoints).alias("low"),
            )
            .agg(F.bool_and(high_parent == low_parent).alias("settled"))
            .where("high != low")
        )
        if edges.where(~F.col("settled")).isEmpty():
            return edges.select(F.col("high").alias("doc"), F.col("low").alias("root"))
