"""Finding and redacting personal data, row by row in built-in functions and without a shuffle.

Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers always
count. Loose patterns propose many more spans, and boosted trees choose among them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.documents import with_document_key, select_with_passthrough
from isotherm.llm.expressions import nested_literal, let, prefix_scan
from isotherm.llm.pii_candidates import (
    STRICT_GENERATORS,
    KINDS,
    LOOSE_GENERATORS,
    find_candidates,
)
from isotherm.llm.pii_model import SpanModel, default_span_model


def _sort_spans(spans: Column, *keys) -> Column:
    def with_keys(span: Column) -> Column:
        return F.struct(
            F.array(*(key(span).cast("long") for key in keys)), span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_keys))["span"]


def _to_spans(found: Column, certain: bool) -> Column:
    def as_span(candidate: Column) -> Column:
        fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(*fields, F.lit(certain).alias("certain"))

    return F.transform(found, as_span)


def _max_preceding_end(spans: Column) -> Column:
    """For each span, the furthest end among those before it."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _drop_contained_spans(spans: Column) -> Column:
    def adding_something(reach: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["certain"] | (span["end"] > reach[i])
        )

    return let(_max_preceding_end(spans), adding_something)


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """An array of ``kind, start, end, certain`` in code points, in order of start.

    All certain spans are there, even if they overlap. A span that the model chose is left out if
    it lies within another.
    """
    certain = _to_spans(find_candidates(text, STRICT_GENERATORS), True)
    chosen = _to_spans(
        F.filter(find_candidates(text, LOOSE_GENERATORS), model.accepts), False
    )
    outermost_first = (
        lambda s: s["start"],
        lambda s: -s["end"],
        lambda s: ~s["certain"],
    )
    return let(
        _sort_spans(F.concat(certain, chosen), *outermost_first), _drop_contained_spans
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """A text with each of its :func:`personal_spans` replaced by a tag such as ``[EMAIL]``."""

    def replacements(reach: Column) -> Column:
        """Per character up to the last span's end: null to keep it, or what to put instead."""

        def stretch(span: Column, i: Column) -> Column:
            start = F.greatest(span["start"], reach[i])
            tag = F.array(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
            kept = F.array_repeat(F.lit(None).cast("string"), start - reach[i])
            erased = F.array_repeat(F.lit(""), span["end"] - start - 1)
            return F.when(span["end"] > start, F.concat(kept, tag, erased))

        return F.flatten(F.array_compact(F.transform(spans, stretch)))

    instead = let(_max_preceding_end(spans), replacements)
    pieces = F.zip_with(
        instead, F.split(text, ""), lambda new, old: F.coalesce(new, old)
    )
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, in the order of kinds and then of starts."""
    kinds = nested_literal(KINDS, "array<string>")
    ordered = _sort_spans(
        spans, lambda s: F.array_position(kinds, s["kind"]), lambda s: s["start"]
    )
    written = F.transform(
        ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(written, ",")


def redact_personal_data(
    documents: DataFrame, model: SpanModel | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """``doc_id, spans, text`` for every row of a table or stream, with the text redacted.

    Without a ``model``, one is trained on made-up examples. A null or empty text gives no spans
    and an empty text. Rows are independent, so repeated and null ids pass through. Other columns
    are left out, but for those in ``carry`` whose names are free; these are not redacted. No rows
    give no rows.
    """
    spans = detect_pii_spans(
        F.col("text"), model or default_span_model(documents.sparkSession)
    )
    # Behind a generator, the search is not repeated for each filter or column that reads it.
    found = with_document_key(documents, carry).withColumn(
        "spans", F.explode(F.array(spans))
    )
    text = redact_spans(F.col("text"), F.col("spans")).alias("text")
    return select_with_passthrough(found, "doc_id", "spans", text)
