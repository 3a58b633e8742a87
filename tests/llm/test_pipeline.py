import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_doc_id,
    make_docs_df,
    random_low_quality_text,
    random_prose,
    words,
)

NOTICE = "All rights are reserved to the owner."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the input tables and return the data directory and the texts by ID.

    Documents with IDs of 200 and above each exercise a specific pipeline stage.
    """
    rng = random.Random(11)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        n: random_prose(rng) if n % 4 else random_low_quality_text(rng)
        for n in range(120)
    }
    question = words(rng, 25)
    essay = random_prose(rng, 12).replace("\n", " ")
    texts |= {
        200: f"{random_prose(rng)}\n{NOTICE}",
        201: f"{NOTICE}\n{random_prose(rng)}",
        202: texts[1],
        203: essay,
        204: f"{essay} The end.",
        205: f"{random_prose(rng, 8)} {question}",
        206: f"{question.capitalize()}.",
        207: None,
        208: random_prose(rng, 600),
    }
    docs_df = make_docs_df(spark, texts).selectExpr(
        "*", "'xx' AS lang", "BIGINT(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.range(120).selectExpr(
        "id AS doc_id", "INT(id % 4 > 0) AS quality"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    make_docs_df(spark, {1: question}).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir, texts


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder, tmp_path):
    data_dir, texts = folder
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df, previous_df = spark.read.parquet(str(tmp_path / name)), docs_df
        assert docs_df.schema == previous_df.schema
        dropped_ids.append(
            collect_by_doc_id(previous_df, "text").keys()
            - collect_by_doc_id(docs_df, "text").keys()
        )
    assert dropped_ids == [{*range(0, 120, 4), 207}, {202}, {204}, {206}]

    retained_docs = collect_by_doc_id(docs_df, "text", "n_chars")
    assert {
        doc_id for doc_id, (text, _) in retained_docs.items() if text != texts[doc_id]
    } == {201, 205}
    assert all(len(text) == n_chars for text, n_chars in retained_docs.values())
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        packed_df.collect()
    )


@pytest.mark.parametrize(
    "stage, ids",
    [
        (corpus_pipeline.keep_good_documents, [None, 1, 1]),
        (corpus_pipeline.strip_repeated_lines, [None, 1, 2, 3]),
        (corpus_pipeline.keep_one_of_each_group, [None, 1, 2, 3]),
        (corpus_pipeline.cut_benchmark_passages, [None, 1, 1, 2, 3]),
        (corpus_pipeline.pack_sequences, [None, 1, 2, 3]),
    ],
)
def test_stages_handle_edge_case_rows_column_collisions_and_empty_input(
    spark, folder, stage, ids
):
    data_dir, texts = folder
    colliding_columns = dict.fromkeys(
        ["rest", "score", "n_dropped", "n_hit", "a.b"], lit("own")
    )
    docs_df = make_docs_df(
        spark, [(None, texts[1]), (1, texts[1]), (1, texts[1]), (2, None), (3, "")]
    )
    rows = (
        stage(spark, docs_df.withColumns(colliding_columns), data_dir)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in rows] == ids
    if stage is not corpus_pipeline.pack_sequences:
        assert {row[name] for row in rows for name in colliding_columns} == {"own"}
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
