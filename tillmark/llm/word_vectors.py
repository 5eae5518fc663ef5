"""Learn word vectors by random indexing and pool them into document vectors.

Every word has a fixed sparse random index vector. A word's learned vector is the sum of its
neighbours' index vectors across the corpus. Words are hashed into a fixed number of buckets, so the
table size is independent of the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.frames import to_utf8_bytes

NUM_BUCKETS = 1 << 16
DIMENSIONS = 64
POOLED_DIMENSIONS = 2 * DIMENSIONS + 4

# Treat punctuation runs as words and preserve case: both are strong signals of text quality.
_WORD_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_NONZEROS = 4
_NUM_STRIPES = 256
_STRIPE_BYTES = 8 * NUM_BUCKETS * DIMENSIONS // _NUM_STRIPES
_FAN_IN = 1024
_WORD_BATCH_SIZE = 1 << 16
_PARTIAL_SCHEMA = "stripe int, sums binary"


def hash_words(text: bytes) -> np.ndarray:
    """Return the hash bucket of each word in ``text``, in order."""
    words = _WORD_PATTERN.findall(text)
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % NUM_BUCKETS


def build_index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero indices and signs of each bucket's left- and right-neighbour vectors."""
    rng = np.random.default_rng(seed)
    shape = (2, NUM_BUCKETS, _NONZEROS)
    return rng.integers(DIMENSIONS, size=shape), rng.choice([-1, 1], size=shape)


def _iter_bigram_batches(
    word_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(word_ids) - 1, _WORD_BATCH_SIZE):
        batch = word_ids[start : start + _WORD_BATCH_SIZE + 1]
        yield batch[:-1], batch[1:]


def _compress_sums(sums: np.ndarray) -> bytes:
    return pa.compress(sums.tobytes(), "zstd", asbytes=True)


def _decompress_sums(sums: pa.Scalar) -> np.ndarray:
    return np.frombuffer(pa.decompress(sums.as_py(), _STRIPE_BYTES, "zstd"), np.int64)


def _merge_partial_sums(partials: pa.Table) -> pa.Table:
    total = sum(map(_decompress_sums, partials["sums"]))
    return pa.table({"stripe": partials["stripe"][:1], "sums": [_compress_sums(total)]})


def learn_word_vectors(docs: DataFrame, seed: int = 42) -> np.ndarray:
    """Learn :data:`NUM_BUCKETS` unit vectors from the full corpus. Unseen buckets are zero.

    Each task computes partial sums, which are merged per stripe in a two-level aggregation. Integer
    arithmetic keeps the result independent of how the corpus is partitioned.
    """

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (indices, signs), sums = build_index_vectors(seed), np.zeros(
            NUM_BUCKETS * DIMENSIONS, np.int64
        )
        texts = (text.as_py() for batch in batches for text in batch[0])
        for left, right in (
            pair for text in texts for pair in _iter_bigram_batches(hash_words(text))
        ):
            for side, (word, neighbour) in enumerate([(right, left), (left, right)]):
                offsets = (
                    indices[side].take(neighbour, axis=0) + (word * DIMENSIONS)[:, None]
                )
                np.add.at(
                    sums, offsets.ravel(), signs[side].take(neighbour, axis=0).ravel()
                )
        if sums.any():
            stripes = list(map(_compress_sums, sums.reshape(_NUM_STRIPES, -1)))
            yield pa.record_batch(
                {"stripe": np.arange(_NUM_STRIPES, dtype=np.int32), "sums": stripes}
            )

    totals = (
        docs.select(to_utf8_bytes())
        .mapInArrow(compute_partial_sums, _PARTIAL_SCHEMA)
        .withColumn("tasks", F.expr(f"spark_partition_id() DIV {_FAN_IN}"))
        .groupBy("stripe", "tasks")
        .applyInArrow(_merge_partial_sums, _PARTIAL_SCHEMA)
        .groupBy("stripe")
        .applyInArrow(_merge_partial_sums, _PARTIAL_SCHEMA)
        .toArrow()
    )
    stripes = np.zeros((_NUM_STRIPES, NUM_BUCKETS * DIMENSIONS // _NUM_STRIPES))
    for stripe, sums in zip(totals["stripe"].to_pylist(), totals["sums"]):
        stripes[stripe] = _decompress_sums(sums)
    vectors = stripes.reshape(NUM_BUCKETS, DIMENSIONS)
    return (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
    ).astype(np.float32)


def pool_word_vectors(text: bytes, vectors: np.ndarray) -> np.ndarray | None:
    """Pool a text's word vectors into one document vector, or return None if it has no words.

    The result contains the mean and standard deviation of the word vectors and the mean cosine
    similarity of adjacent words. It also includes features that averaging loses: the distinct word
    ratio, distinct bigram ratio and log word count.
    """
    word_ids = hash_words(text)
    if not len(word_ids):
        return None
    unique_ids, counts = np.unique(word_ids, return_counts=True)
    embeddings = vectors.take(unique_ids, axis=0)
    weights = (counts / len(word_ids)).astype(np.float32)
    mean = weights @ embeddings
    std = np.sqrt(weights @ np.square(embeddings - mean))
    cosine_sum = sum(
        np.vdot(vectors.take(left, axis=0), vectors.take(right, axis=0))
        for left, right in _iter_bigram_batches(word_ids)
    )
    num_unique_bigrams = (
        np.count_nonzero(np.diff(np.sort(word_ids[:-1] * NUM_BUCKETS + word_ids[1:])))
        + 1
    )
    per_word_stats = np.array([cosine_sum, len(unique_ids), num_unique_bigrams]) / len(
        word_ids
    )
    return np.concatenate([mean, std, per_word_stats, [np.log(len(word_ids))]])
