"""Temperature-based source mixing: upsample small sources and downsample large ones.

A source's weight is its share of the tokens raised to an exponent, then normalised. Exponent 1
preserves the original proportions, and 0 weights all sources equally.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.frames import LookupTable, pack_columns, unpack_columns, write_scratch
from tillmark.operators.ordering import rank_rows
from tillmark.session import materialize

_BISECTION_STEPS = 50
_TOLERANCE = 1e-12
_SOURCE_BYTES = "96 + coalesce(octet_length(source.name), 0)"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for temperature sampling.

    The exponent is lowered from 1 until the weights' entropy is ``target_entropy`` times that of
    uniform weights, or until some source would be read more than ``max_epochs`` times. The mix has
    ``budget_share`` times the corpus's tokens, and is shuffled in blocks of about ``block_tokens``.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 0.9
    block_tokens: int = 16_384
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be positive and at most max_epochs")


DEFAULT_MIXTURE = MixtureConfig()


def _bisect_nearest_feasible(
    is_feasible: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Bisect between ``feasible`` and ``target`` for the feasible value nearest to ``target``."""
    if is_feasible(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if is_feasible(midpoint) else (feasible, midpoint)
        )
    return feasible


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, mixture: MixtureConfig
) -> float:
    """Solve for the exponent, given ``source_counts[i]`` sources of ``sizes[i]`` tokens each."""
    if source_counts.sum() < 2:
        return 1.0
    shares = sizes / (sizes @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return (
            entropy
            >= mixture.target_entropy * math.log(source_counts.sum()) - _TOLERANCE
        )

    def within_epoch_limit(exponent: float) -> bool:
        epochs = mixture.budget_share * compute_weights(exponent) / shares
        return epochs.max() <= mixture.max_epochs + _TOLERANCE

    return _bisect_nearest_feasible(
        within_epoch_limit,
        1.0,
        _bisect_nearest_feasible(meets_entropy_target, 0.0, 1.0),
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name"))


def _sampling_hash(mixture: MixtureConfig) -> Column:
    return F.xxhash64(F.lit(mixture.seed), "doc_id", "text")


def _count_tokens(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | None
) -> DataFrame:
    count_expr = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    token_counts = docs.select(
        _source_join_key().alias("source"),
        _sampling_hash(mixture).alias("draw"),
        F.greatest(count_expr, F.lit(0)).cast("long").alias("tokens"),
    )
    return write_scratch(token_counts, "token-counts")


def _build_sampling_plan(token_counts: DataFrame, mixture: MixtureConfig) -> DataFrame:
    totals = materialize(
        token_counts.groupBy("source").agg(F.sum("tokens").alias("n_tokens"))
    )
    # Safe to collect: N tokens give fewer than sqrt(2 N) distinct totals for any number of sources.
    histogram = totals.filter("n_tokens > 0").groupBy("n_tokens").count().toArrow()
    sizes, source_counts = (
        np.array(column, float) for column in histogram.sort_by("n_tokens").columns
    )
    exponent = solve_exponent(sizes, source_counts, mixture)

    weight = F.pow("n_tokens", F.lit(exponent)) / float(sizes**exponent @ source_counts)
    budget = mixture.budget_share * float(sizes @ source_counts)
    return (
        totals.withColumn("exponent", F.lit(exponent))
        .withColumn("weight", F.when(F.col("n_tokens") > 0, weight).otherwise(0.0))
        .withColumn("budget", F.round(F.col("weight") * budget).cast("long"))
        .withColumn("epochs", F.expr("coalesce(try_divide(budget, n_tokens), 0)"))
    )


def compute_source_weights(
    docs: DataFrame,
    mixture: MixtureConfig = DEFAULT_MIXTURE,
    tokens: Column | None = None,
) -> DataFrame:
    """Return ``n_tokens``, ``exponent``, ``weight``, ``budget`` and ``epochs`` per ``source``."""
    plan = _build_sampling_plan(_count_tokens(docs, mixture, tokens), mixture)
    return plan.withColumn("source", F.col("source.name"))


def _with_block_order(df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add ``block`` and ``turn``, the block's sort key from 0 to 1 within its ``epoch``."""
    n_blocks = F.greatest(F.ceil(F.col("n_tokens") / mixture.block_tokens), F.lit(1))
    block_hash = F.xxhash64(F.lit(mixture.seed), "source", "epoch", "block")
    df = df.withColumn("block", F.pmod("draw", n_blocks))
    return df.withColumn("turn", F.shiftrightunsigned(block_hash, 11) / float(1 << 53))


def _find_epoch_cutoffs(
    token_counts: DataFrame, plan: LookupTable, mixture: MixtureConfig
) -> DataFrame:
    """Return the ``last`` sort key that fits the token budget in each source's partial epoch."""
    partial_epochs = plan.attach(token_counts, "draw", "inner").filter(
        "try_mod(budget, n_tokens) > 0"
    )
    candidates = _with_block_order(
        partial_epochs.withColumn("epoch", F.expr("budget DIV n_tokens")), mixture
    )
    candidates = candidates.selectExpr(
        "source", "turn", "draw", "tokens", "budget % n_tokens AS rest"
    )
    ranked = rank_rows(candidates, ["source", "turn", "draw"], running=["tokens"]).rows
    ranked = ranked.withColumn("before", F.expr("running_tokens - tokens"))
    source_offsets = ranked.groupBy("source").agg(F.min("before").alias("start"))
    return (
        LookupTable(source_offsets, ["source"], _SOURCE_BYTES)
        .attach(ranked, "draw")
        .filter("before - start + tokens / 2 <= rest")
        .groupBy("source")
        .agg(F.max(F.struct("turn", "draw")).alias("last"))
    )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = DEFAULT_MIXTURE,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled copy of a document, with ``epoch``, ``block`` and ``position``.

    A source is read in epochs, each a new permutation of its blocks, until its budget is met to
    the nearest document. ``position`` runs from about 0 to 1 in every source, so ordering by it
    interleaves the blocks of all sources in proportion to their weights. No text is shuffled here.

    ``tokens`` is a document's token count and defaults to its word count. Null and empty texts use
    no budget and are sampled with their block; a source without any tokens is dropped. Null is
    treated as a separate source. Rows with the same id and text are kept or dropped together. The
    three new columns overwrite existing columns with the same names.
    """
    token_counts = _count_tokens(docs, mixture, tokens)
    plan = LookupTable(
        _build_sampling_plan(token_counts, mixture).filter("budget > 0"),
        ["source"],
        _SOURCE_BYTES,
    )
    plan_with_cutoffs = plan.table.join(
        _find_epoch_cutoffs(token_counts, plan, mixture), "source", "left"
    )
    packed = pack_columns(docs, source=_source_join_key(), draw=_sampling_hash(mixture))
    exploded = (
        LookupTable(plan_with_cutoffs, ["source"], _SOURCE_BYTES)
        .attach(packed, "draw", "inner")
        .withColumn("epoch", F.expr("explode(sequence(0L, (budget - 1) DIV n_tokens))"))
    )
    sampled = _with_block_order(exploded, mixture).filter(
        "epoch < budget DIV n_tokens OR struct(turn, draw) <= last"
    )
    with_position = sampled.withColumn("position", F.expr("(epoch + turn) / epochs"))
    return unpack_columns(with_position, "epoch", "block", "position")
