"""Transform raw documents in a data directory into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input
columns and recompute ``n_chars`` from the text; other columns pass through regardless of their
names or null values. Every stage processes texts in full and returns empty output for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from reelrank.llm.corpus import Scratch, write_step
from reelrank.llm.decontamination import decontaminate
from reelrank.llm.jaccard_join import drop_near_duplicates
from reelrank.llm.line_dedup import drop_repeated_lines
from reelrank.llm.packing import pack_documents
from reelrank.llm.quality_classifier import score_quality
from reelrank.llm.queries import quality_model, read_table, word_tokenizer
from reelrank.session import start_session

# Drop the entire document if more than this fraction of its words come from the benchmark.
MAX_CONTAMINATION = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality classifier, which rejects null and empty texts. Duplicates are kept."""
    model = quality_model(spark, sf_dir)
    return _apply_operator(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in earlier documents, and drop documents this leaves with no words.

    For duplicate ids, the row with the greatest text value is kept. Rows with a null id or a null
    or empty text pass through unchanged.
    """
    has_content = r"n_dropped = 0 OR text RLIKE '\\S'"
    return _apply_operator(docs, lambda df: drop_repeated_lines(df).filter(has_content))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Rows with no id or no words are kept."""
    return _apply_operator(docs, drop_near_duplicates)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them.

    Rows are evaluated independently, even duplicates and null ids. Null and empty texts are kept.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    within_threshold = f"n_hit <= {MAX_CONTAMINATION} * n_words"
    return _apply_operator(
        docs, lambda df: decontaminate(df, benchmark_df).filter(within_threshold)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences. See ``pack_documents`` for edge cases."""
    return pack_documents(docs, word_tokenizer()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for name, stage in STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, sf_dir), name)
        name, stage = STAGES[-1]
        return write_step(stage(spark, docs, sf_dir), name).rows


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator's row filtering and text changes, returning only the input columns."""
    passthrough = struct("*").dropFields("text").alias("rest")
    result_df = operator(docs.select("doc_id", "text", passthrough))
    updates = {"text": col("text"), "n_chars": length("text").cast("long")}
    return result_df.select(
        [updates.get(c, col("rest")[c]).alias(c) for c in docs.columns]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the pieces, as Parquet")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output)
