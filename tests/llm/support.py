"""Synthetic text and pure-Python reference implementations of the corpus operators."""

import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = "an be co du el fi go hu in jo ka lé mo nu or pa ri so tu ve".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "two Words É",
    "a\x00b \x1c 😀   c",
]


def prose(seed, num_words):
    """Generate synthetic text with about 12 words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(11 * " " + "\n") for word in words).strip()


def with_clashing_columns(df, names):
    return df.withColumns({name: F.lit("mine") for name in names.split()})


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text, width=3):
    words = split_on_whitespace((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(1, len(words) - width + 1)) if words else ()
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_hamming_pairs(fingerprints, max_distance):
    """Return key pairs whose 64-bit fingerprints differ in at most ``max_distance`` bits."""
    return [
        (a, b)
        for a, left in fingerprints.items()
        for b, right in fingerprints.items()
        if a < b and ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def base_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_repeated_substrings(texts, min_length):
    """Return the maximal removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + min_length] for d in encoded for i in range(len(d) - min_length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"x" * min_length
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
            )
        )
    return results


def compute_contamination(text, items, width=10):
    """Return the word count, contaminated word count and ids of the matching benchmark items."""

    def tokenize(raw_text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (raw_text or "").translate(ASCII_LOWERCASE_TABLE),
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    positions_by_word = {}
    for position, word in enumerate(words):
        positions_by_word.setdefault(word, []).append(position)
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for start in range(max(1, len(item_words) - width + 1)) if item_words else ():
            ngram = item_words[start : start + width]
            for position in positions_by_word.get(ngram[0], ()):
                if words[position : position + len(ngram)] == ngram:
                    hit_positions.update(range(position, position + len(ngram)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )
