"""Compact per-document reports that run each operator on the full tables in a data directory.

Texts, spans and token ids are reported as digests, which makes runs easy to compare.
"""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from reelrank.llm.decontamination import decontaminate
from reelrank.llm.html_extraction import extract_main_text
from reelrank.llm.jaccard_join import similarity_components
from reelrank.llm.language_model import score_texts
from reelrank.llm.line_dedup import drop_repeated_lines
from reelrank.llm.packing import pack_documents
from reelrank.llm.quality_classifier import LineModel, fit_line_model, score_quality
from reelrank.llm.quality_rules import judge_by_rules
from reelrank.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from reelrank.llm.substring_dedup import remove_repeats
from reelrank.llm.words import SPACES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> str:
    """Return a SQL predicate that selects about one in ``num_folds`` documents.

    Selection uses a hash of the id, so it is independent of the rest of the corpus.
    """
    return f"crc32(CAST(doc_id AS STRING)) % {num_folds} = 0"


def word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for packing, by default under ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def quality_model(spark: SparkSession, data_dir: str) -> LineModel:
    """Fit the quality classifier on an 80% training split of the labelled documents."""
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT {held_out(5)}")
    return fit_line_model(read_table(spark, data_dir, "documents"), train_labels)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items match."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark_items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS LONG) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    # Plain replacements plus a literal pattern are many times faster than one whitespace regex.
    spaced_expr = reduce(
        "replace({}, chr({}), ' ')".format, SPACES.strip(b" "), "coalesce(text, '')"
    )
    normalized_expr = f"trim(regexp_replace({spaced_expr}, '  +', ' '))"
    deduplicated_docs = remove_repeats(read_table(spark, data_dir, "documents"))
    digest_expr = f"sha2({normalized_expr}, 256) AS kept_sha256"
    return deduplicated_docs.selectExpr("doc_id", "n_words", "n_removed", digest_expr)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic measures and whether it passes the rule-based filter."""
    measure_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_docs = judge_by_rules(read_table(spark, data_dir, "documents"))
    return scored_docs.select(
        "doc_id", *measure_columns, "base_failed", "kept", "quality_probability"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines removed as duplicates of earlier documents, and hash the rest."""
    deduplicated_docs = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest_expr = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return deduplicated_docs.selectExpr("doc_id", "n_lines", "n_dropped", digest_expr)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the regex matches, plus all spans."""

    def serialize_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans_expr = serialize_spans(f"filter(secrets, s -> s.kind != '{RANDOM}')")
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({pattern_spans_expr}, 256) AS base_sha256",
        f"{serialize_spans('secrets')} AS spans",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document chunk's position in the training sequences, with a token checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), word_tokenizer(tokenizer_dir)
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    scored_docs = score_texts(
        read_table(spark, data_dir, "documents"), f"NOT {held_out(10)}"
    )
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scored_docs.selectExpr(
        "doc_id",
        f"{held_out(10)} AS held_out",
        *count_columns,
        "unigram_score AS base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its minimum document id."""
    return similarity_components(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality classifier score and whether it is in the holdout set."""
    scored_docs = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored_docs.selectExpr(
        "doc_id", f"{held_out(5)} AS held_out", "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_pages.select("page_id", "url", "text", "n_chars")
