"""Recency, frequency and monetary value (RFM) scoring for buyers.

Scores are assigned by comparing each buyer's metrics with bin edges, which avoids a global sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.literals import array_literal
from tillmark.functions.numbers import total
from tillmark.functions.text import bucketize, map_values
from tillmark.functions.times import EPOCH, elapsed_days, time_literal
from tillmark.operators.ordering import top_rows
from tillmark.operators.quantiles import OrderStatistic, order_statistics
from tillmark.session import materialize_with_metrics

# RFM codes targeted by marketing. All remaining codes map to 'other'.
ACTION_GROUPS = {
    "best": ("333",),
    "lapsed": ("111",),
    "promising": ("233", "332", "211"),
    "rare_valuable": ("133", "313", "231"),
}

BINS = 3

_MAX_BINS = 9
_SKETCH_ACCURACY = 1000


class _BinEdges(NamedTuple):
    """Interior bin edges for each metric. Frequency edges include ``user_id`` as a tiebreaker."""

    recency: Sequence[int]
    frequency: Sequence[tuple[int, int]]
    monetary: Sequence[Decimal | float]


def buyer_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate ``last_purchase``, ``frequency`` and ``monetary`` per ``user_id``.

    Purchases with a null date are included.
    """
    return purchases.groupBy("user_id").agg(
        F.max("purchase_date").alias("last_purchase"),
        F.count("*").alias("frequency"),
        total("amount").alias("monetary"),
    )


def known_buyer_totals(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Return :func:`buyer_totals` for buyers in ``shoppers``, which must have a unique ``id``."""
    # Spark would push a semi join below the aggregation, where a high-volume buyer can skew it.
    return buyer_totals(purchases).join(shoppers.selectExpr("id AS user_id"), "user_id")


def combine_totals(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the :func:`buyer_totals` of two disjoint sets of purchases."""
    return (
        earlier.unionByName(later)
        .groupBy("user_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("frequency").alias("frequency"),
            total("monetary").alias("monetary"),
        )
    )


def with_recency(buyers: DataFrame, as_of_sql: str) -> DataFrame:
    """Add ``recency``: whole days from each buyer's last purchase to the time ``as_of_sql``."""
    recency = elapsed_days("last_purchase", as_of_sql).alias("recency")
    return buyers.select("user_id", "last_purchase", recency, "frequency", "monetary")


def rfm_metrics(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value for each buyer in ``shoppers``.

    Recency is relative to the latest purchase across these buyers, not the current date, and is
    null for buyers with no dated purchases.
    """
    buyers, stats = materialize_with_metrics(
        known_buyer_totals(purchases, shoppers), latest="string(max(last_purchase))"
    )
    return with_recency(buyers, time_literal(stats["latest"] or EPOCH)).drop(
        "last_purchase"
    )


def rfm_scores(
    metrics: DataFrame, bins: int = BINS, approximate: bool = False
) -> DataFrame:
    """Add ``r``, ``f`` and ``m`` scores from 1 to ``bins`` (best), dropping rows with null recency.

    Edge k is the value at zero-based rank ``(n - 1) * k // bins`` and is its bin's inclusive upper
    bound. Recency and monetary ties get the same score; frequency ties are broken by ``user_id``.
    Approximate edges use one quantile sketch per metric and have a rank error of about 0.1%.
    """
    if not 2 <= bins <= _MAX_BINS:
        raise ValueError(f"bins must lie between 2 and {_MAX_BINS}")
    valid_df = metrics.filter(F.col("recency").isNotNull())
    edges = (_approximate_edges if approximate else _exact_edges)(valid_df, bins)
    if edges is None:
        return valid_df.withColumns(dict.fromkeys("rfm", F.lit(1)))

    def make_sort_key(frequency: str | int, user_id: str | int) -> Column:
        return F.expr(f"struct(bigint({frequency}) AS times, bigint({user_id}) AS id)")

    sort_key = make_sort_key("frequency", "user_id")
    scores = range(1, bins + 1)
    return valid_df.select(
        "*",
        bucketize(F.col("recency"), edges.recency, scores[::-1]).alias("r"),
        bucketize(
            sort_key, [make_sort_key(*edge) for edge in edges.frequency], scores
        ).alias("f"),
        bucketize(F.col("monetary"), edges.monetary, scores).alias("m"),
    )


def with_action_groups(
    scores: DataFrame,
    bins: int = BINS,
    groups: Mapping[str, Sequence[str]] = ACTION_GROUPS,
) -> DataFrame:
    """Add the three-digit ``rfm`` code and its ``action_group``.

    ``groups`` uses tertile codes. For other values of ``bins``, each bin maps to the tertile that
    contains its midpoint.
    """
    tertiles = F.concat_ws(
        "", *(F.expr(f"(6 * {name} - 3) DIV {2 * bins} + 1") for name in "rfm")
    )
    group = map_values(
        tertiles, {code: name for name, codes in groups.items() for code in codes}
    )
    return scores.withColumns(
        {
            "rfm": F.concat_ws("", *"rfm"),
            "action_group": F.coalesce(group, F.lit("other")),
        }
    )


def code_distribution(scored_buyers: DataFrame) -> DataFrame:
    """Count ``buyers`` per :func:`with_action_groups` code, ranked descending in ``position``."""
    counts = scored_buyers.groupBy("rfm").agg(F.count("*").alias("buyers"))
    max_codes = _MAX_BINS**3
    ranked = top_rows(counts, [F.desc("buyers"), "rfm"], max_codes)
    return ranked.select("rfm", "buyers", "position")


def group_summary(scored_buyers: DataFrame) -> DataFrame:
    """Compute buyer count, revenue, and average recency and frequency per ``action_group``."""
    return scored_buyers.groupBy("action_group").agg(
        F.count("*").alias("buyers"),
        total("monetary").alias("revenue"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
    )


def _edge_ranks(size: int, bins: int) -> list[int]:
    return [(size - 1) * k // bins for k in range(1, bins)]


def _add_tiebreaker_ids(
    buyers: DataFrame, edges: Sequence[OrderStatistic]
) -> list[tuple[int, int]]:
    """Pair each frequency edge with the ``user_id`` at rank ``ties_before`` among tied buyers."""
    by_name = {f"edge{index}": edge for index, edge in enumerate(edges)}
    tied_ids = buyers.selectExpr(
        *(
            f"if(frequency = {edge.value}, user_id, NULL) AS {name}"
            for name, edge in by_name.items()
        )
    )
    id_stats = order_statistics(
        tied_ids,
        {
            name: lambda _, rank=edge.ties_before: [rank]
            for name, edge in by_name.items()
        },
    )
    return [
        (edge.value, id_stats[name].picks[0].value) for name, edge in by_name.items()
    ]


def _exact_edges(buyers: DataFrame, bins: int) -> _BinEdges | None:
    stats = order_statistics(
        buyers, dict.fromkeys(_BinEdges._fields, partial(_edge_ranks, bins=bins))
    )
    if not stats["frequency"].size:
        return None
    return _BinEdges(
        recency=[stat.value for stat in stats["recency"].picks],
        frequency=_add_tiebreaker_ids(buyers, stats["frequency"].picks),
        monetary=[stat.value for stat in stats["monetary"].picks],
    )


def _approximate_edges(buyers: DataFrame, bins: int) -> _BinEdges | None:
    probabilities = array_literal([k / bins for k in range(1, bins)], "double")
    metrics = ("recency", "frequency", F.col("monetary").cast("double"))
    sketches = (
        F.percentile_approx(metric, probabilities, _SKETCH_ACCURACY)
        for metric in metrics
    )
    size, recency, frequency, monetary = buyers.agg(F.count("*"), *sketches).first()
    if not size:
        return None
    count_aggs = (
        f"array(count_if(frequency < {n}), count_if(frequency = {n}))"
        for n in frequency
    )
    frequency_edges = [
        OrderStatistic(value, min(max(rank - num_below, 0), num_ties - 1))
        for value, rank, (num_below, num_ties) in zip(
            frequency, _edge_ranks(size, bins), buyers.selectExpr(*count_aggs).first()
        )
    ]
    return _BinEdges(recency, _add_tiebreaker_ids(buyers, frequency_edges), monetary)
