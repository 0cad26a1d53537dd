"""Test the corpus reports and pipeline on sample data, empty tables and edge cases."""

import hashlib
import itertools
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_low_quality_text,
    generate_sentence,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    collect_tuples,
)
from tillhouse.llm import queries, queries_sql
from tillhouse.queries.inputs import read_table, get_table_path
from tillhouse.scratch import materialize

REPORTS = [
    queries.pii_report,
    queries.deduplicated_lines,
    queries.quality_assessments,
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.packed_pieces,
    queries.benchmark_contamination,
    queries.leaked_secrets,
    queries.language_model_scores,
]


def digest(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement", "unstated"),
    [
        (queries.quality_assessments, queries_sql.TEXT_COUNTS, ("kept", "quality")),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS, ()),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION, ()),
    ],
    ids=["quality", "near_duplicates", "contamination"],
)
def test_report_matches_sql(spark, small_data, query, statement, unstated):
    assert_matches_sql(query(spark, small_data).drop(*unstated), statement, small_data)


def test_quality_scores_predict_held_out_labels(spark, medium_data):
    labels_df = read_table(spark, medium_data, "labels")
    scored_df = (
        queries.quality_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recalls = collect_tuples(
        scored_df.groupBy("quality").agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        )
    )
    assert len(recalls) == 2 and all(recall >= 0.95 for _, recall in recalls)


def test_conversation_digests_match_input(spark, small_data):
    expected = []
    for conv_id, group in itertools.groupby(
        fetch_sql_rows("FROM conversations ORDER BY ALL", small_data),
        lambda row: row[0],
    ):
        turns = [row[2:] for row in group]
        assistant_texts = [text for role, text in turns if role == "assistant"]
        turns_digest = digest(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                turns_digest,
                len("".join(assistant_texts)),
                digest(assistant_texts),
                True,
            )
        )
    result_df = queries.conversation_digests(
        read_table(spark, small_data, "conversations")
    ).drop("formatted_chars")
    assert_same_rows(collect_tuples(result_df), expected)


def test_empty_tables_produce_empty_results(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(get_table_path(small_data, name))[:0],
            get_table_path(tmp_path, name),
        )
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark, str(tmp_path)).collect(),
            [corpus_pipeline.run, *REPORTS],
        )
        assert not any(results)


def test_all_null_tables_produce_one_row_per_document(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(get_table_path(small_data, name))
        pq.write_table(
            pa.Table.from_pylist([{}, {}], schema), get_table_path(tmp_path, name)
        )
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: len(query(spark, str(tmp_path)).collect()), REPORTS)
        ) == [2] * len(REPORTS)


def test_each_pipeline_stage_removes_only_expected_documents(spark, tmp_path):
    words = generate_sentence(50, 120).split()
    question = generate_sentence(51, 25)
    footer = generate_sentence(52, 15)
    rewrapped_text = "\n".join(" ".join(line) for line in itertools.batched(words, 30))
    clean_rows = [
        (doc_id, f"{generate_sentence(doc_id, 60)}\n{footer}") for doc_id in range(30)
    ] + [(30, " ".join(words))]
    dirty_rows = [
        (100, generate_low_quality_text(0)),
        (101, clean_rows[3][1]),
        (102, rewrapped_text),
        (103, f"{generate_sentence(53, 60)} {question}"),
    ]
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}),
        get_table_path(tmp_path, "benchmark"),
    )
    docs_df = create_documents_df(
        spark, clean_rows + dirty_rows + EDGE_CASE_ROWS
    ).withColumn("n_chars", F.length("text").cast("bigint"))

    removed_ids_by_stage = [
        [100, 9001, 9002, 9003, None, -9007],
        [101],
        [102, 9005],
        [103],
    ]
    remaining_ids = [doc_id for doc_id, _ in clean_rows + dirty_rows + EDGE_CASE_ROWS]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), "stage")
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            collect_tuples(docs_df.select("doc_id")),
            [(doc_id,) for doc_id in remaining_ids],
        )

    assert collect_tuples(
        docs_df.filter(F.col("text").contains(footer)).select("doc_id")
    ) == [(0,)]
    assert docs_df.filter(F.length("text") != F.col("n_chars")).isEmpty()
    first_pieces_df = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, str(tmp_path)
    ).filter("piece = 0")
    assert_same_rows(
        collect_tuples(first_pieces_df.select("doc_id")),
        [(doc_id,) for doc_id in remaining_ids],
    )
