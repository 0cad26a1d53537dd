"""Reports that run each corpus operator with its production settings on the tables in a data directory.

Texts and lists are reported as SHA-256 digests where that makes runs easier to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat import (
    format_conversations,
    formatted_text,
    loss_text,
    parse_turns,
)
from tillhouse.llm.decontamination import measure_contamination
from tillhouse.llm.documents import DOCUMENT_KEY, get_tokenizer_path
from tillhouse.llm.kernels.secret_spans import BASE_RULES
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.near_dedup import group_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.pii import find_pii, generate_synthetic_examples, train_pii_model
from tillhouse.llm.quality_classifier import classify_quality
from tillhouse.llm.quality_rules import assess_quality
from tillhouse.llm.secret_scan import scan_secrets
from tillhouse.llm.spans import format_spans
from tillhouse.llm.unigram import score_by_word_frequency
from tillhouse.operators.joins import join_null_safe
from tillhouse.queries.inputs import read_table

END_ID = 2
GOOD_SCORE_THRESHOLD = 0.3


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `certain` PII span counts by kind, their digest, and all spans to redact."""
    docs = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("pii", lambda span: span["certain"])
    return find_pii(docs, train_pii_model(generate_synthetic_examples(docs))).select(
        "doc_id",
        *_span_summary_columns(certain_spans, ("email", "ip", "card", "phone")),
        format_spans(F.col("pii")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed, and the number removed."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic text counts, whether it is kept, and its rule-based probability of being good."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessments_df = assess_quality(read_table(spark, data_dir, "documents"))
    return assessments_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the documents labelled good in four of five folds."""
    trusted_docs = read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & (_fold() != 0)
    )
    return classify_quality(
        read_table(spark, data_dir, "documents"), trusted_docs
    ).select(
        "doc_id",
        (_fold() == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted"),
        "class_prior",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by the group's smallest id."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then extract and hash the turns and the loss-mask text from the output."""
    formatted = formatted_text(F.col("segments"))
    parts_df = format_conversations(turns).select(
        "conv_id",
        "part",
        "valid",
        parse_turns(formatted).alias("turns"),
        loss_text(F.col("segments")).alias("loss"),
        F.length(formatted).alias("n_chars"),
    )
    serialised_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    sorted_parts = F.sort_array(
        F.collect_list(
            F.struct("part", F.array_join(serialised_turns, "").alias("listed"), "loss")
        )
    )
    return parts_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(F.array_join(sorted_parts["listed"], ""), 256).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sha2(F.array_join(sorted_parts["loss"], ""), 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
        F.bool_and("valid").alias("valid"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and report the position of each piece."""
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=END_ID,
    )
    return pieces_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark 10-grams, and which benchmark items match."""
    contamination_df = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts of secret assignments, access keys and hex keys, their digest, and all secret spans."""
    kinds = tuple(rule.kind for rule in BASE_RULES)
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(*kinds))
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_span_summary_columns(base_spans, kinds),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under the unigram and attention models, with one fold held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold() == 1
    baseline_df = score_by_word_frequency(docs, held_out)
    model_scores_df = score_documents(
        docs, get_tokenizer_path("byte_bpe_50k.tiktoken"), held_out
    )
    scores_df = model_scores_df.groupBy(*DOCUMENT_KEY).agg(
        F.min("score").alias("score"), F.min("n_subwords").alias("n_subwords")
    )
    return join_null_safe(baseline_df, scores_df, DOCUMENT_KEY).drop("text_hash")


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5


def _span_summary_columns(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(spans), 256).alias("base_sha256"),
    ]
