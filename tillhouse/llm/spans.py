"""Helpers for arrays of spans: structs of `kind`, `start` and `end`, as zero-based, end-exclusive code point offsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `[KIND]`. Overlapping spans are merged and take the first span's kind."""

    def make_accumulator(redacted: Column, position: Column) -> Column:
        return F.struct(redacted.alias("written"), position.alias("position"))

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(
            text, acc["position"] + 1, span["start"] - acc["position"]
        )
        appended = F.concat(
            acc["written"],
            preceding_text,
            F.lit("["),
            F.upper(span["kind"]),
            F.lit("]"),
        )
        redacted = F.when(span["start"] < acc["position"], acc["written"]).otherwise(
            appended
        )
        return make_accumulator(redacted, F.greatest(acc["position"], span["end"]))

    sorted_spans = F.sort_array(
        F.transform(
            spans,
            lambda span: F.struct(
                *(span[field].alias(field) for field in ("start", "end", "kind"))
            ),
        )
    )
    return F.aggregate(
        sorted_spans,
        make_accumulator(F.lit(""), F.lit(0)),
        redact_span,
        lambda acc: F.concat(acc["written"], F.substr(text, acc["position"] + 1)),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted_spans, ",")
