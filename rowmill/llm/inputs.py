"""Read corpus tables, each stored as a `NAME.parquet` file or directory in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowmill.llm.tokens import ByteBpe
from rowmill.sources.folders import Folder

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*COLUMNS[name])


def read_and_repartition(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning if it is small and has too few files."""
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) < n_cores:
        if Folder(spark, f"{data_dir}/{name}.parquet").size() <= _ROW_GROUP_BYTES:
            return df.repartition(n_cores)
    return df


def read_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return ByteBpe.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
