"""Shared helpers for corpus operators: text columns, document keys and checkpointing."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.kernels.texts import iter_chunk_slices
from tillhouse.operators.joins import MaterializedTable, materialize_with_stats

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes, which would make a kernel fail, replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> list[Column]:
    """Return the column expressions that compute a document's `DOCUMENT_KEY`."""
    return [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def join_on_document_key(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> tuple[DataFrame, Column]:
    """Join documents to annotations keyed by `DOCUMENT_KEY`.

    Returns the joined DataFrame and the annotation struct column, named to avoid collisions with document columns.
    """
    struct_name = "_" * max(map(len, docs.columns)) + "facts"
    annotation = F.col(struct_name)
    doc_id, text_hash = document_key()
    join_condition = doc_id.eqNullSafe(annotation["doc_id"]) & (
        text_hash == annotation["text_hash"]
    )
    return (
        docs.join(
            annotations.select(F.struct("*").alias(struct_name)), join_condition, how
        ),
        annotation,
    )


def map_chunks(
    kernel: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply a kernel to non-null texts in chunks of a few megabytes. The kernel must return one result per value."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch[chunk]) for chunk in iter_chunk_slices(batch)]
        )

    return F.arrow_udf(apply, result_type)(values)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, preventing the optimizer from inlining an expensive `value` into each reference or loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def checkpoint_step(rows: DataFrame, label: str, **totals: Column) -> MaterializedTable:
    """Write an intermediate result to the shared checkpoint directory and clean up its upstream shuffle files.

    Downstream steps, including retries after executor loss, read from the checkpoint.
    """
    with override_session_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize_with_stats(rows, label, **totals)


@contextmanager
def override_session_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Use only for settings that do not affect results."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def discard(*checkpoints: MaterializedTable) -> None:
    """Free the storage of checkpoints that will not be read again."""
    for checkpoint in checkpoints:
        checkpoint.discard()


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
