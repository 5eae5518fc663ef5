"""Utilities for half-open ``[start, stop)`` text spans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start int, stop int>>"

Span = tuple[int, int]


def from_structs(structs: Iterable[dict] | None) -> list[Span]:
    """Convert a :data:`SPANS_TYPE` value to a list of spans. Null becomes an empty list."""
    return [(span["start"], span["stop"]) for span in structs or ()]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def remove_spans(text: bytes, spans: Iterable[Span]) -> bytes:
    """Remove ``spans`` from ``text``. The spans must be sorted and non-overlapping."""
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))


def total_length(column: str) -> Column:
    """Sum the span lengths in each row of a :data:`SPANS_TYPE` column."""
    return F.expr(
        f"aggregate({column}, 0L, (total, span) -> total + span.stop - span.start)"
    )
