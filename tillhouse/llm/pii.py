"""Detect and redact PII: emails, IP addresses, and card, phone, social security and bank numbers.

High-recall generators propose overlapping candidate spans. Boosted trees score each on format and context
features, and the scores are calibrated per PII type on held-out examples. Spans are redacted if they meet the
probability threshold or match one of a few unambiguous formats. Inference requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    discard,
    map_chunks,
    checkpoint_step,
    valid_utf8_text,
)
from tillhouse.llm.kernels.boosting import fit_trees
from tillhouse.llm.kernels.pii_candidates import (
    PII_TYPES,
    find_candidate_spans,
    extract_span_features,
)
from tillhouse.llm.kernels.pii_detector import Calibration, PiiModel, detect_pii_spans
from tillhouse.llm.kernels.pii_examples import generate_synthetic_example
from tillhouse.llm.spans import redact_spans

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, probability: double, certain: boolean>>"
_MARGIN_STEP = 0.25
_HOLDOUT_MODULUS = 4
_PROSE_PATTERN = r"(?<!\S)(?:\p{L}{1,20}[.,]?\s){10,60}"


def find_pii(
    docs: DataFrame, model: PiiModel, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace the `pii` column, an array of detected spans sorted by kind and start.

    Each span has a calibrated `probability`, and `certain` is true if it was accepted on format alone. Score ties
    between overlapping candidates go to the greater kind and position. Each row is scanned in full and
    independently, regardless of id, so duplicate rows get identical spans. Null and empty texts have no spans,
    and empty input gives an empty result.
    """
    return docs.withColumn("pii", _pii_spans(model, min_probability))


def redact_pii(
    docs: DataFrame, model: PiiModel, min_probability: float = 0.5
) -> DataFrame:
    """Replace each detected span in `text` with a `[KIND]` placeholder. Null text stays null."""
    return docs.withColumn(
        "text", redact_spans(F.col("text"), _pii_spans(model, min_probability))
    )


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 16_000, n_prose_documents: int = 200
) -> DataFrame:
    """Generate annotated texts by inserting random PII values and hard negatives among words from the corpus.

    Use this when no labelled data exists. The words come from one prose excerpt from each of up to `n_prose_documents` documents.
    """
    excerpts = (
        docs.select(F.regexp_extract(valid_utf8_text(), _PROSE_PATTERN, 0))
        .limit(n_prose_documents)
        .collect()
    )
    prose_words = " ".join(excerpt for (excerpt,) in sorted(excerpts)).split()
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    example_type = pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})

    @F.arrow_udf("text string, spans array<struct<kind: string, start: int, end: int>>")
    def generate_examples(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [
                generate_synthetic_example(seed, prose_words)
                for seed in seeds.to_pylist()
            ],
            example_type,
        )

    return (
        docs.sparkSession.range(n_examples)
        .select(generate_examples("id").alias("example"))
        .select("example.*")
    )


def train_pii_model(annotated: DataFrame, max_training_rows: int = 100_000) -> PiiModel:
    """Train a model on rows of `text` and `spans`, which must list all PII in the text by `kind`, `start` and `end`.

    A quarter of the texts are held out, and all their candidate spans are used for calibration. The trees are
    fitted on at most `max_training_rows` candidates from the remaining texts.
    """

    def label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = pa.struct(
            {
                "fold": pa.int64(),
                "kind": pa.string(),
                "features": pa.list_(pa.int8()),
                "right": pa.bool_(),
            }
        )
        for batch in batches:
            rows = [
                (
                    doc["fold"],
                    span.kind,
                    extract_span_features(doc["text"], span),
                    span._asdict() in (doc["spans"] or ()),
                )
                for doc in batch.to_pylist()
                for span in find_candidate_spans(doc["text"])
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    def to_feature_matrix(features: pa.Array) -> np.ndarray:
        return features.flatten().to_numpy().reshape(len(features), -1)

    spans = F.transform(
        "spans",
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    fold = F.pmod(F.xxhash64(valid_utf8_text()), F.lit(_HOLDOUT_MODULUS))
    texts = annotated.select(
        valid_utf8_text().alias("text"), spans.alias("spans"), fold.alias("fold")
    )
    candidates = checkpoint_step(
        texts.mapInArrow(
            label_candidates,
            "fold long, kind string, features array<byte>, right boolean",
        ),
        "pii",
    )

    training = candidates.rows.filter(F.col("fold") > 0).orderBy(
        F.xxhash64("features", "right")
    )
    sample = training.limit(max_training_rows).select("features", "right").toArrow()
    if not sample.num_rows:
        raise ValueError("the annotated texts hold no candidate span to learn from")
    trees = fit_trees(
        to_feature_matrix(sample["features"].combine_chunks()),
        sample["right"].to_numpy(),
    )

    @F.arrow_udf("double")
    def predict_margin(features: pa.Array) -> pa.Array:
        return pa.array(trees.margin(to_feature_matrix(features)))

    margin_bin = (
        F.floor(predict_margin("features") / _MARGIN_STEP) * _MARGIN_STEP
    ).alias("margin")
    held_out = candidates.rows.filter(F.col("fold") == 0).select(
        "kind", "right", margin_bin
    )
    counts = sorted(
        held_out.groupBy("kind", "margin")
        .agg(F.count_if("right"), F.count("*"))
        .collect()
    )
    discard(candidates)
    return PiiModel(
        trees,
        {
            kind: fit_isotonic_calibration(
                row[1:] for row in counts if row["kind"] == kind
            )
            for kind in PII_TYPES
        },
    )


def fit_isotonic_calibration(bins: Iterable[tuple[float, int, int]]) -> Calibration:
    """Fit an isotonic regression (pool adjacent violators) to `(margin, n_positive, n_total)` bins sorted by ascending margin."""
    pools: list[tuple[float, int, int]] = []
    for margin, n_positive, n_total in bins:
        while pools and pools[-1][1] * n_total >= n_positive * pools[-1][2]:
            margin, prev_positive, prev_total = pools.pop()
            n_positive, n_total = n_positive + prev_positive, n_total + prev_total
        pools.append((margin, n_positive, n_total))
    return Calibration(
        tuple(margin for margin, _, _ in pools),
        tuple(n_positive / n_total for _, n_positive, n_total in pools),
    )


def _pii_spans(model: PiiModel, min_probability: float) -> Column:
    return map_chunks(
        partial(detect_pii_spans, model=model, min_probability=min_probability),
        valid_utf8_text(),
        _SPANS_SCHEMA,
    )
