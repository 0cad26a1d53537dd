"""Scoring and selection of candidate PII spans for redaction."""

from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.kernels.boosting import BoostedTrees
from tillhouse.llm.kernels.pii_candidates import (
    PII_TYPES,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_high_confidence_spans,
    extract_span_features,
)

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "certain": pa.bool_(),
    }
)
_CANDIDATE_BATCH_SIZE = 8192


class Calibration(NamedTuple):
    """An increasing step function from margins to the fraction of held-out candidates that were true positives."""

    margins: tuple[float, ...] = ()
    probabilities: tuple[float, ...] = ()

    def probability(self, margin: float) -> float:
        """Return the calibrated probability, or 0 if the margin is below the first step."""
        return (0.0, *self.probabilities)[
            np.searchsorted(self.margins, margin, side="right")
        ]

    def threshold(self, min_probability: float) -> float:
        """Return the lowest step margin that reaches `min_probability`, or infinity if none does."""
        return (*self.margins, np.inf)[
            np.searchsorted(self.probabilities, min_probability)
        ]


class PiiModel(NamedTuple):
    """Boosted trees trained on `extract_span_features` output, with a margin calibration for each PII type."""

    trees: BoostedTrees
    calibrations: dict[str, Calibration]


def detect_pii_spans(
    texts: pa.Array, model: PiiModel, min_probability: float
) -> pa.Array:
    """Return the spans to redact in each text, ordered by kind and start."""
    candidate_rows = np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    texts_by_row = dict(
        zip(
            candidate_rows.tolist(), texts.take(candidate_rows).to_pylist(), strict=True
        )
    )
    thresholds = {
        kind: calibration.threshold(min_probability)
        for kind, calibration in model.calibrations.items()
    }

    accepted: dict[int, list[tuple[float, Span]]] = {row: [] for row in texts_by_row}
    candidates = (
        (row, span)
        for row, text in texts_by_row.items()
        for span in find_candidate_spans(text)
    )
    for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
        margins = model.trees.margin(
            np.array(
                [extract_span_features(texts_by_row[row], span) for row, span in batch]
            )
        )
        for (row, span), margin in zip(batch, margins.tolist(), strict=True):
            if margin >= thresholds[span.kind]:
                accepted[row].append((margin, span))

    spans_by_row = {
        row: _resolve_overlapping_spans(text, accepted[row], model)
        for row, text in texts_by_row.items()
    }
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], pa.list_(SPAN_TYPE)
    )


def _resolve_overlapping_spans(
    text: str, scored_spans: list[tuple[float, Span]], model: PiiModel
) -> list[tuple]:
    """Keep all high-confidence spans, then greedily select non-overlapping candidates by descending margin.

    A candidate may contain high-confidence spans, but may not partially overlap or duplicate them.
    """
    high_confidence_spans = find_high_confidence_spans(text)
    is_high_confidence, is_selected = np.zeros((2, len(text) + 1), bool)
    for _, start, end in high_confidence_spans:
        is_high_confidence[start:end] = True
    selected_spans = [(*span, 1.0, True) for span in high_confidence_spans]
    for margin, (kind, start, end) in sorted(scored_spans, reverse=True):
        has_partial_overlap = any(
            is_high_confidence[edge - 1] and is_high_confidence[edge]
            for edge in (start, end)
        )
        if not (
            has_partial_overlap
            or is_high_confidence[start:end].all()
            or is_selected[start:end].any()
        ):
            is_selected[start:end] = True
            selected_spans.append(
                (kind, start, end, model.calibrations[kind].probability(margin), False)
            )
    return sorted(
        selected_spans, key=lambda span: (PII_TYPES.index(span[0]), *span[1:3])
    )
