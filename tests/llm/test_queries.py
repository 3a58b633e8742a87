import duckdb
import pytest

from reelrank.llm import queries, queries_sql
from reelrank.llm.__main__ import main

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.repeated_lines: queries_sql.REPEATED_LINES,
}


@pytest.fixture(scope="module")
def database(medium_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture
def ask(spark, medium_dir, database):
    """Return a helper that runs SQL in DuckDB and fetches the first row.

    The Spark query's output is registered as ``result`` alongside the input tables.
    """
    return lambda query, sql: (
        database.register("result", query(spark, medium_dir).toArrow())
        .sql(sql)
        .fetchall()[0]
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_reports_match_reference_sql(spark, medium_dir, database, query):
    result_df = query(spark, medium_dir)
    expected = database.sql(SQL_BY_QUERY[query])
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_classifier_is_accurate_on_holdout_set(ask):
    sql = "SELECT avg((predicted = quality)::INT) FROM result NATURAL JOIN labels WHERE held_out"
    assert ask(queries.quality_scores, sql)[0] > 0.97


def test_quality_rules_agree_with_unseen_labels(ask):
    sql = """SELECT avg((kept::INT = quality)::INT)
        FROM result NATURAL JOIN labels WHERE n_words >= 20"""
    assert ask(queries.rule_verdicts, sql)[0] > 0.97


def test_language_model_beats_unigram_baseline_on_holdout_set(ask):
    sql = "SELECT sum(score - base_score) / sum(n_tokens) FROM result WHERE held_out"
    assert ask(queries.text_likelihoods, sql)[0] > 0.2


def test_secret_counts_match_regex_baseline(ask):
    sql = """SELECT bool_and(n_hex = len(regexp_extract_all(text, '[0-9a-f]{24,}'))),
        max(n_hex) > 0,
        bool_and(sha256(spans) = base_sha256 OR spans LIKE '%random%')
        FROM result NATURAL JOIN documents"""
    assert ask(queries.secret_findings, sql) == (True, True, True)


def test_extracts_one_block_per_article_heading_and_paragraph(ask):
    sql = """SELECT bool_and(len(string_split(text, chr(10)))
            = len(regexp_extract_all(html, '<(h1|p)>(<b>)?[^<]')) AND n_chars = length(text))
        FROM pages LEFT JOIN result USING (page_id)"""
    assert ask(queries.page_texts, sql) == (True,)


def test_report_runs_from_cli(spark, small_dir, tmp_path):
    main(["packed_pieces", small_dir, "--output", str(tmp_path / "pieces")], spark)
    chunks_df = spark.read.parquet(str(tmp_path / "pieces"))
    fill_ratio = chunks_df.selectExpr(
        "sum(length) / 4096 / count(DISTINCT sequence_id)"
    ).first()[0]
    assert 0.97 < fill_ratio <= 1
