"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The
benchmark's word n-grams are broadcast as a hash index. Every document n-gram is looked up in the
index, and each match is verified against the actual words to rule out hash collisions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillmark.llm import spans
from tillmark.llm.frames import (
    pack_columns,
    make_rowwise_udf,
    unpack_columns,
    to_utf8_bytes,
)
from tillmark.session import materialize, materialize_with_metrics

NGRAM_SIZE = 10
MAX_INDEX_BYTES = 64 << 20

_NORMALISATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_ENTRY_BYTES = 48
_FILTER_SLOTS_PER_NGRAM = 16
_FINDING_TYPE = f"n_words long, hit_spans {spans.SPANS_TYPE}, items array<string>"


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _prefix_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return prefix sums of word hashes. An n-gram's hash is the difference of two of them."""
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)),
        out=prefix_sums[1:],
    )
    return prefix_sums.view(np.int64)


def extract_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return each item's distinct n-grams as ``item``, ``hash``, ``width`` and ``words``.

    An item shorter than ``ngram_size`` yields one shorter n-gram, or none if it has no words.
    """

    def extract_ngrams(text: bytes) -> list[tuple[int, int, bytes]]:
        words = _tokenize(text)
        width = min(ngram_size, len(words))
        prefix_sums = _prefix_hashes(words)
        hashes = (prefix_sums[width:] - prefix_sums[:-width]).tolist() if words else []
        return [
            (ngram_hash, width, b" ".join(words[i : i + width]))
            for i, ngram_hash in enumerate(hashes)
        ]

    ngrams = make_rowwise_udf(
        extract_ngrams, "array<struct<hash long, width int, words binary>>"
    )(to_utf8_bytes())
    item = F.col("item_id").cast("string").alias("item")
    return benchmark.select(item, F.inline(ngrams)).distinct()


def _build_ngram_index(ngrams: pa.Table) -> dict:
    """Build a hash-sorted n-gram index with a bitmap prefilter that quickly rejects most misses."""
    ngrams = ngrams.sort_by("hash").combine_chunks()
    hashes = ngrams["hash"].to_numpy()
    prefilter = np.zeros(
        1 << (len(hashes) * _FILTER_SLOTS_PER_NGRAM).bit_length(), bool
    )
    prefilter[hashes & (len(prefilter) - 1)] = True
    widths = ngrams["width"].unique().to_pylist()
    return {"flags": prefilter, "hashes": hashes, "widths": widths, "windows": ngrams}


def _find_candidate_matches(
    words: list[bytes], index: dict
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the word range and index row range of each n-gram whose hash is in the index."""
    prefix_sums = _prefix_hashes(words)
    prefilter = index["flags"]
    for width in index["widths"]:
        hashes = prefix_sums[width:] - prefix_sums[:-width]
        starts = np.flatnonzero(prefilter[hashes & (len(prefilter) - 1)])
        lower = index["hashes"].searchsorted(hashes[starts], "left")
        upper = index["hashes"].searchsorted(hashes[starts], "right")
        for hit in np.flatnonzero(lower < upper):
            yield int(starts[hit]), int(starts[hit]) + width, int(lower[hit]), int(
                upper[hit]
            )


def _scan_text(
    text: bytes, prior_finding: dict | None, index: dict
) -> tuple[int, list, list[str]]:
    """Scan ``text`` against one index shard and merge the verified hits with ``prior_finding``."""
    words = _tokenize(text)
    hits = spans.from_structs(prior_finding and prior_finding["hit_spans"])
    items_by_ngram: dict[bytes, list] = {}
    for start, stop, lower, upper in _find_candidate_matches(words, index):
        ngram = b" ".join(words[start:stop])
        if ngram not in items_by_ngram:
            entries = index["windows"].slice(lower, upper - lower).to_pylist()
            items_by_ngram[ngram] = [
                entry["item"] for entry in entries if entry["words"] == ngram
            ]
        if items_by_ngram[ngram]:
            hits.append((start, stop))
    items = set(prior_finding["items"] if prior_finding else ()).union(
        *items_by_ngram.values()
    ) - {None}
    return len(words), spans.merge_spans(hits), sorted(items)


def _build_scan_column(broadcast_index: Broadcast) -> Column:
    scan_udf = make_rowwise_udf(
        lambda text, finding: _scan_text(text, finding, broadcast_index.value),
        _FINDING_TYPE,
    )
    # Mark as nondeterministic so Spark does not run it once for a filter and again for a projection.
    return scan_udf.asNondeterministic()(to_utf8_bytes("row.text"), "finding")


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, set_bytes: int
) -> DataFrame:
    entry_size_sql = f"{_ENTRY_BYTES} + length(words) + coalesce(octet_length(item), 0)"
    ngrams_df, metrics = materialize_with_metrics(
        extract_benchmark_ngrams(benchmark, ngram_size),
        bytes=f"coalesce(sum({entry_size_sql}), 1)",
    )
    num_shards = math.ceil(metrics["bytes"] / set_bytes)
    scanned_df = pack_columns(
        docs, finding=F.lit(None).cast(f"struct<{_FINDING_TYPE}>")
    )
    for shard in range(num_shards):
        shard_df = ngrams_df.filter(
            F.pmod(F.xxhash64("hash", "item"), F.lit(num_shards)) == shard
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(shard_df.toArrow())
        )
        scanned_df = scanned_df.withColumn(
            "finding", _build_scan_column(broadcast_index)
        )
        if shard < num_shards - 1:
            scanned_df = materialize(scanned_df)
            broadcast_index.unpersist()
    return scanned_df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    set_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``items``, replacing columns of those names.

    ``hit_spans`` holds the maximal zero-based word ranges covered by n-grams from ``benchmark``
    (``item_id``, ``text``). ``items`` holds the ids of the matching items as sorted strings.

    Documents are never shuffled. If the benchmark's n-grams exceed ``set_bytes``, the index is
    broadcast in shards with one scan per shard, which gives the same result.

    Null text has no words. Each row is processed independently, regardless of its id. Items that
    share an id count as one, and an item with a null id produces hits but is omitted from ``items``.
    """
    findings_df = _scan_documents(docs, benchmark, ngram_size, set_bytes).select(
        "row", "finding.*"
    )
    n_hit = spans.total_length("hit_spans")
    return unpack_columns(
        findings_df.withColumn("n_hit", n_hit), "n_words", "n_hit", "hit_spans", "items"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    set_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return only the rows for which :func:`find_contamination` finds no hits, unchanged."""
    findings_df = _scan_documents(docs, benchmark, ngram_size, set_bytes)
    return unpack_columns(findings_df.filter("size(finding.hit_spans) = 0"))


def _remove_hit_spans(text: bytes | None, hits: list[dict]) -> bytes | None:
    if not hits:
        return text
    word_offsets = [
        match.span()
        for match in re.finditer(rb"[^ ]+", text.translate(_NORMALISATION_TABLE))
    ]
    byte_spans = (
        (word_offsets[start][0], word_offsets[stop - 1][1])
        for start, stop in spans.from_structs(hits)
    )
    return spans.remove_spans(text, byte_spans)


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    set_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove each hit span from ``text``, from its first word to its last, keeping all rows."""
    cleaned_text = make_rowwise_udf(_remove_hit_spans, "binary")(
        F.col("row.text").cast("binary"), "finding.hit_spans"
    )
    findings_df = _scan_documents(docs, benchmark, ngram_size, set_bytes)
    return unpack_columns(
        findings_df.withColumn(
            "row", F.col("row").withField("text", cleaned_text.cast("string"))
        )
    )
