"""Tests for the query plan and task properties that the operators need in order to scale."""

import itertools
import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_sentence
from tests.support import collect_tuples
from tillhouse.llm.documents import checkpoint_step, get_tokenizer_path
from tillhouse.llm.kernels import best_fit, minhash, pii_detector, texts
from tillhouse.llm.line_dedup import DEFAULT_SIMILARITY, assign_lsh_buckets
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_rules import drop_low_quality
from tillhouse.llm.secret_scan import mask_secrets, scan_secrets


def pack(docs):
    return pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.tiktoken"), end_id=2, sequence_length=64
    )


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("operator", [drop_low_quality, mask_secrets, pack])
def test_plan_has_one_python_pass_and_no_shuffle(spark, plan_of, operator):
    plan = plan_of(operator(create_documents_df(spark, EDGE_CASE_ROWS)))
    assert len(re.findall(r"\bapply\(|MapInArrow", plan)) == 1
    assert "Exchange" not in plan


def test_lsh_bucketing_preaggregates_before_single_shuffle_without_python_udfs(
    spark, plan_of
):
    lines_df = spark.range(9).selectExpr("id % 2 AS node", "string(id) AS line")
    plan = plan_of(assign_lsh_buckets(lines_df, DEFAULT_SIMILARITY))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_first"
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_lsh_bucketing_does_not_materialize_shingle_arrays(spark, capsys):
    lines_df = spark.range(9).selectExpr("id AS node", "string(id) AS line")
    assign_lsh_buckets(lines_df, DEFAULT_SIMILARITY).explain("formatted")
    assert not re.search(r"array_distinct|transform\(", capsys.readouterr().out)


def test_packing_is_deterministic_when_task_retry_reorders_rows(spark):
    rows = [(i % 50, generate_sentence(i, 1 + i % 9)) for i in range(200)]
    first, second = (
        collect_tuples(pack(create_documents_df(spark, ordering).coalesce(1)))
        for ordering in (rows, rows[::-1])
    )
    assert first == second


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The access key is a fake test value.
    docs = spark.range(1).select(
        F.lit(b"\xff\xfe AKIA" + b"X" * 16).cast("string").alias("text")
    )
    assert collect_tuples(scan_secrets(docs).select("secrets.start")) == [([3],)]


def test_checkpoint_step_preserves_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    assert checkpoint_step(spark.range(9).distinct(), "test").n_rows == 9
    assert spark.conf.get(conf_key) == original_value


def test_chunks_cover_all_texts_and_exceed_size_limit_by_at_most_one_text(monkeypatch):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 100)
    sizes = np.array([0, 30, 30, 500, 0, 99, 1, 100, 5])
    sizes_by_chunk = [
        sizes[chunk]
        for chunk in texts.iter_chunk_slices(pa.array(["x" * size for size in sizes]))
    ]
    assert np.concatenate(sizes_by_chunk).tolist() == sizes.tolist()
    assert all(text_sizes[:-1].sum() < 100 for text_sizes in sizes_by_chunk)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(["abcdefgh", *"aA\x00Éé \r"])).map("".join), min_size=1
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(strings):
    words = [text.encode().lower().split() for text in strings]
    hashes, offsets = texts.hash_words(pa.array(["skipped", *strings])[1:])
    assert np.diff(offsets).tolist() == list(map(len, words))
    word_hash_pairs = set(zip(itertools.chain(*words), hashes.tolist(), strict=True))
    assert (
        len(word_hash_pairs) == len(dict(word_hash_pairs)) == len(set(hashes.tolist()))
    )


def test_kernels_unpickle_without_package_installed(tmp_path):
    pickled_kernels = cloudpickle.dumps(
        [
            best_fit.pack_partition,
            minhash.compute_signatures,
            pii_detector.detect_pii_spans,
        ]
    )
    script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_kernels, cwd=tmp_path, check=True
    )
