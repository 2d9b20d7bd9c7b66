"""Convert raw documents to token ids in five stages, each reading the previous stage's output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. All but the last
return the `documents` schema and drop any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.cli import create_spark_session
from rowmill.llm.copied_blocks import remove_copied_blocks
from rowmill.llm.decontamination import drop_contaminated, mark_contamination
from rowmill.llm.inputs import COLUMNS, read_and_repartition, read_table, read_tokenizer
from rowmill.llm.language import UNDETERMINED, identify_language, train_language_model
from rowmill.llm.near_duplicates import drop_near_duplicates
from rowmill.llm.support.scratch import ScratchTables
from rowmill.llm.tokens import encode_and_decode

DOCUMENT_COLUMNS = COLUMNS["documents"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in a language found in the `documents` table in `sf_dir`.

    Rows whose text is null or has no letters are dropped. The input `lang` column is neither used
    for prediction nor modified.
    """
    model = train_language_model(read_table(spark, sf_dir, "documents"))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identify_language(docs, model).filter(is_known).select(*DOCUMENT_COLUMNS)


def cut_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document, and update `n_chars`.

    Documents emptied by the removal are dropped. Those with nothing removed, including null or
    empty texts, pass through unchanged. Duplicate rows get the same result.
    """
    is_unchanged = F.col("n_removed_chars") == 0
    return (
        remove_copied_blocks(docs)
        .filter(is_unchanged | (F.col("text") != ""))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of repeated rows one stays, and so it is with null and blank texts, which form one group.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the `benchmark` table in `sf_dir`.

    All other rows pass through unchanged, including duplicates and null or empty texts.
    """
    marked_df = mark_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(marked_df).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and checksums of the ids and the decoded text.

    Null or empty text produces no ids.
    """
    return encode_and_decode(docs.select(*DOCUMENT_COLUMNS), read_tokenizer()).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_copied_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet in the shared directory.

    Only the final table, which backs the returned DataFrame, is retained.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_and_repartition(spark, sf_dir, "documents")
    with ScratchTables(spark, "corpus_pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.keep(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    args = parser.parse_args()
    run(create_spark_session("corpus_pipeline"), args.data_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
