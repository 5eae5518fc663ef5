"""Text normalization and labelling."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear-time on long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def text_literal(text: str) -> str:
    """Return ``text`` as a SQL string constant, hex-encoded if it contains special characters."""
    return (
        f"string(X'{text.encode().hex()}')" if set(text) & set("'\\$") else f"'{text}'"
    )


def strip_whitespace(text: str) -> Column:
    """Strip surrounding Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return F.expr(f"regexp_replace({text}, r'{_OUTER_WHITESPACE_PATTERN}', '')")


def map_values(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a small mapping, returning null for unmapped values."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string,string>"), text
    )


def correct_typos(text: Column, vocabulary: Sequence[str]) -> Column:
    """Correct values that differ from a vocabulary word by a single character substitution."""
    corrected = F.when(text.isin(*vocabulary), text)
    for word in vocabulary:
        patterns = (
            f"{re.escape(word[:i])}.{re.escape(word[i + 1 :])}"
            for i in range(len(word))
        )
        corrected = corrected.when(
            text.rlike(rf"(?s)\A(?:{'|'.join(patterns)})\z"), word
        )
    return corrected.otherwise(text)


def bucketize(value: Column, bounds: Sequence[Any], labels: Sequence[Any]) -> Column:
    """Return the label of the first bucket whose inclusive upper bound is at least ``value``.

    Requires one more label than bounds. The last label covers all other values, including null.
    """
    if not bounds or len(labels) != len(bounds) + 1:
        raise ValueError("give at least one bound, and one more label than bounds")
    bucket = F.when(value <= bounds[0], labels[0])
    for bound, label in zip(bounds[1:], labels[1:]):
        bucket = bucket.when(value <= bound, label)
    return bucket.otherwise(labels[-1])
