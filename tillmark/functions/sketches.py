"""Approximate distinct counts using mergeable HyperLogLog sketches."""

from __future__ import annotations

# 2**14 registers give a standard error of 0.8 percent in about 8 kB.
_REGISTER_BITS = 14


def distinct_sketch(value: str) -> str:
    """Return SQL for an HLL sketch of non-null values of any type, including empty strings."""
    return f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_REGISTER_BITS})"
