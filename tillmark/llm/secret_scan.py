"""Detect credentials in text with a broad regex, then filter false positives with a random forest.

The model is trained on labelled findings. Features include a candidate's length, character class
transitions, dictionary coverage, file path and surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.forest import fit_forest, forest_to_sql
from tillmark.llm.frames import (
    LookupTable,
    pack_columns,
    sample_distinct,
    unpack_columns,
    row_key,
    write_scratch,
)
from tillmark.session import materialize, materialize_with_metrics

MAX_TRAINING_ROWS = 20_000
MIN_WORD_COUNT = 5
THRESHOLD = 0.5

# Match an assigned value of 8+ characters, or any token of 16+ that is not a single word.
CANDIDATE_PATTERN = (
    r"""(?<![^\s"'=:])(?<=[=:][ \t]{0,3}["']?)(?!//)[^\s"',;:=<>(){}\[\]]{8,}+={0,2}"""
    r"|(?<![\w+/-])(?![A-Za-z][a-z]*+(?![\w+/-]))[\w+/-]{16,}+(?:={1,2}(?![\w\"']))?"
)

_CONTEXT_CHARS = 40
_SUBWORD_PATTERN = r"[A-Z]?[a-z]{3,}+|[A-Z]{3,}(?![a-z])"


def _match_ratio_sql(pattern: str) -> str:
    return f"regexp_count(value, r'{pattern}') / length(value)"


def _contains_pattern_sql(column: str, pattern: str) -> str:
    return f"coalesce({column} RLIKE r'(?i){pattern}', false)"


FEATURES = {
    "value_length": "length(value)",
    "digits": _match_ratio_sql(r"\d"),
    "capitals": _match_ratio_sql("[A-Z]"),
    "separators": _match_ratio_sql("[-_/.]"),
    "hex_digits": _match_ratio_sql("[0-9A-Fa-f]"),
    "letter_digit_changes": _match_ratio_sql(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
    "case_changes": _match_ratio_sql("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
    "symbol_changes": _match_ratio_sql(r"[^\W_](?=[\W_])|[\W_](?=[^\W_])"),
    "unchanged": _match_ratio_sql(r"(.)(?=\1)"),
    "dictionary_coverage": "known_chars / length(value)",
    "in_sample_path": _contains_pattern_sql(
        "path", r"(^|[/_.-])(test|fixture|example|sample|mock|doc)s?\b"
    ),
    "in_settings_path": _contains_pattern_sql(
        "path", r"config|settings|secret|\.(env|ini|ya?ml|properties)$"
    ),
    "in_lock_path": _contains_pattern_sql("path", r"[.-]lock\b|\.sum$"),
    "assigned": _contains_pattern_sql("before", r"[=:]\W{0,4}$"),
    "after_secret_word": _contains_pattern_sql(
        "before",
        r"(key|token|secret|passw(or)?d|pwd|credentials?|auth\w*|bearer)\W{0,6}$",
    ),
    "after_digest_word": _contains_pattern_sql(
        "before",
        r"(commit|revision|sha\d*|md5|hash|checksum|digest|etag|integrity|uuid)\W{0,6}$",
    ),
    "near_sample_word": _contains_pattern_sql(
        "concat_ws(' ', before, value, after)",
        r"example|sample|dummy|fake|placeholder|your[_ -]",
    ),
}


def build_corpus_dictionary(
    docs: DataFrame, min_count: int = MIN_WORD_COUNT
) -> DataFrame:
    """Return each lower-case ``word`` of 3+ letters that occurs at least ``min_count`` times."""
    words = docs.selectExpr(
        "explode(regexp_extract_all(text, '[a-z]{3,}+', 0)) AS word"
    )
    return (
        words.groupBy("word").count().filter(F.col("count") >= min_count).select("word")
    )


def find_candidates(files: DataFrame) -> DataFrame:
    """Extract each candidate's ``value``, ``start`` offset and context from every distinct file."""
    matches = files.select(
        row_key().alias("key"),
        "path",
        F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0).alias("values"),
        "text",
    ).select(
        "*",
        F.when(F.size("values") > 0, F.split("text", CANDIDATE_PATTERN)).alias("gaps"),
    )
    with_context = F.expr(
        f"""transform(values, (value, nth) -> struct(nth, value, length(gaps[nth]) AS gap,
            right(gaps[nth], {_CONTEXT_CHARS}) AS before,
            left(gaps[nth + 1], {_CONTEXT_CHARS}) AS after))"""
    )
    candidates = (
        matches.select("key", "path", F.inline_outer(with_context))
        .filter("nth IS NOT NULL")
        .distinct()
    )
    window = Window.partitionBy("key", "path").orderBy("nth")
    stop = F.sum(F.col("gap") + F.length("value")).over(window)
    return candidates.withColumn("start", stop - F.length("value")).drop("nth", "gap")


def _with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the :data:`FEATURES` columns. ``findings`` is scanned several times."""
    subwords = F.explode(
        F.regexp_extract_all("value", F.lit(_SUBWORD_PATTERN), 0)
    ).alias("piece")
    keyed = findings.withColumn("digest", F.sha2("value", 256))
    words = keyed.select("digest", "value").distinct().select("digest", subwords)
    words = words.withColumn("word", F.lower("piece"))
    # The dictionary grows with the corpus, so first filter it to words that occur in candidates.
    word_lookup = LookupTable(
        words.select("word").distinct().join(dictionary, "word"), ["word"]
    )
    known_words = word_lookup.attach(words, "digest", "inner")
    coverage = known_words.groupBy("digest").agg(
        F.sum(F.length("word")).alias("known_chars")
    )
    with_coverage = LookupTable(coverage, ["digest"], "112").attach(
        keyed, F.struct(*findings.columns)
    )
    features = {name: F.expr(sql).cast("double") for name, sql in FEATURES.items()}
    return with_coverage.fillna({"known_chars": 0}).withColumns(features)


@dataclass(frozen=True)
class SecretScanner:
    """Detect secrets using a dictionary and a forest compiled to SQL over :data:`FEATURES`."""

    dictionary: DataFrame
    forest: str

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``digest`` and ``score`` to rows of ``value``, ``before``, ``after`` and ``path``."""
        features = _with_features(write_scratch(findings, "findings"), self.dictionary)
        return features.select(
            *findings.columns, "digest", F.expr(self.forest).alias("score")
        )

    def scan(self, files: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Find and score all candidates in rows of ``doc_id``, ``path`` and ``text``.

        Texts are scanned in full. Returns ``doc_id``, ``path``, zero-based character offsets
        ``start`` and ``stop``, ``value_sha256`` instead of the raw value, ``score``, and
        ``is_secret`` (``score >= threshold``). Null or empty texts yield no candidates, and a null
        path matches no path features. Duplicate rows are reported once. Other columns are ignored.
        """
        return self.score(find_candidates(files)).select(
            F.col("key.id").alias("doc_id"),
            "path",
            "start",
            F.expr("start + length(value) AS stop"),
            F.col("digest").alias("value_sha256"),
            "score",
            (F.col("score") >= threshold).alias("is_secret"),
        )

    def redact(
        self, files: DataFrame, threshold: float = THRESHOLD, mask: str = "[SECRET]"
    ) -> DataFrame:
        """Return all rows, replacing every occurrence of a text's own secrets with ``mask``."""
        secrets = self.score(find_candidates(files)).filter(F.col("score") >= threshold)
        longest_first = (
            "sort_array(collect_set(struct(length(value), value)), false).value"
        )
        doc_secrets = secrets.groupBy("key").agg(F.expr(f"{longest_first} AS secrets"))
        joined = LookupTable(
            doc_secrets, ["key"], "64 + length(array_join(secrets, space(16)))"
        ).attach(pack_columns(files, key=row_key()), None)
        mask_col = F.lit(mask)
        masked = F.reduce(
            "secrets",
            "row.text",
            lambda text, secret: F.replace(text, secret, mask_col),
        )
        row = F.col("row").withField("text", F.coalesce(masked, "row.text"))
        return unpack_columns(joined.withColumn("row", row))


def train_scanner(
    findings: DataFrame,
    dictionary: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 42,
) -> SecretScanner:
    """Train a scanner on rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    ``dictionary`` has one column of lower-case words; see :func:`build_corpus_dictionary`. The
    forest is fitted on at most ``max_training_rows`` distinct findings, sampled by hash. Rows
    without a value or label are ignored. If none remain, every candidate is classified as a secret.
    """
    words = write_scratch(dictionary.toDF("word").distinct(), "dictionary")
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled = findings.select(*columns).filter("value != '' AND is_secret IS NOT NULL")
    sample, metrics = materialize_with_metrics(
        sample_distinct(labelled, max_training_rows, seed), rows="count(*)"
    )
    if not metrics["rows"]:
        return SecretScanner(words, "1D")

    # The sample is bounded, so sort it in a single partition to make training deterministic.
    examples = (
        _with_features(sample, words).repartition(1).sortWithinPartitions(*columns)
    )
    examples = materialize(
        examples.select(*FEATURES, F.col("is_secret").cast("double"))
    )
    model = fit_forest(examples, list(FEATURES), "is_secret", seed)
    return SecretScanner(words, forest_to_sql(model, list(FEATURES)))
