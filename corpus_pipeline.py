"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns. See
each stage's operator for how it handles null or duplicate ids, null, empty or very long texts, extra
columns and empty tables.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.documents import checkpoint_step, get_tokenizer_path
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_rules import drop_low_quality
from tillhouse.llm.queries import END_ID
from tillhouse.queries.inputs import read_table
from tillhouse.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, drop documents with no lines left, and recompute `n_chars` if present."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each document chunk's token ids and position."""
    return pack_documents(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=END_ID)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = checkpoint_step(stage(spark, docs, sf_dir), name)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
