"""Detect each file's license from its own notice, falling back to the nearest license file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.frames import LookupTable, write_scratch
from tillmark.llm.license_templates import standard_templates

MIN_SIMILARITY = 0.5
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser))?$"
)
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|permission (?:is hereby|to use)|redistribut"
    r"|public domain|creative commons|cc[ -]by|cc0 |gpl\b"
)
# Matches a newline that is not followed by a comment line.
_PASSAGE_BREAK_PATTERN = r"\n(?![ \t]*+(?:#|//|\*|--|;|%))"
_PARAGRAPH_BREAK_PATTERN = r"\n\s*\n"
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?i)(?:copyright|©|\(c\))(?:\s|©|\(c\)){0,8}+\d{4}.*?(?=\.\s|\n|all rights|$)"
)
_DIRECTORY_BYTES = "160 + 2 * octet_length(directory)"


def _term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear frequency ``tf`` of each unigram and bigram in ``text``, per ``keys``."""
    stripped_text = F.regexp_replace("text", _COPYRIGHT_HOLDER_PATTERN, " ")
    normalized_text = F.regexp_replace(F.lower(stripped_text), "licence", "license")
    words = F.regexp_extract_all(normalized_text, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    bigrams_sql = "zip_with(words, slice(words, 2, size(words)), (one, next) -> one || ' ' || next)"
    return (
        df.select(*keys, F.array_remove(words, "the").alias("words"))
        .selectExpr(*keys, f"explode(words || array_compact({bigrams_sql})) AS term")
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _build_inverted_index(templates: DataFrame) -> LookupTable:
    """Map each ``term`` to its ``idf`` across licenses and its weight in each template vector."""
    keyed_df = templates.select(
        "license", "text", F.xxhash64("license", "text").alias("template")
    )
    terms_df = _term_frequencies(keyed_df.dropna().distinct(), "license", "template")
    num_licenses = templates.agg(F.count_distinct("license")).scalar()
    idf_df = terms_df.groupBy("term").agg(F.count_distinct("license").alias("users"))
    idf_df = idf_df.select(
        "term", (1 + F.log(num_licenses / F.col("users"))).alias("idf")
    )

    weight = F.col("tf") * F.col("idf")
    l2_norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    posting = F.struct(
        "template", "license", "length", (weight / F.col("length")).alias("weight")
    )
    weighted_df = terms_df.join(idf_df, "term").withColumn("length", l2_norm)
    index_df = weighted_df.groupBy("term", "idf").agg(
        F.collect_list(posting).alias("postings")
    )
    return LookupTable(index_df, ["term"], "64 + 64 * size(postings)")


def match_passages(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Match each row of ``passage`` id and ``text`` to its best template by TF-IDF cosine similarity.

    Returns ``license``, ``similarity`` and ``evidence``, which is the similarity times the L2 norm
    of the template vector. Out-of-vocabulary terms get the minimum IDF, the same as terms found in
    every template. Passages are joined to templates only on shared terms.
    """
    terms_df = _build_inverted_index(templates).attach(
        _term_frequencies(passages, "passage"), "passage"
    )
    weighted_df = terms_df.select(
        "passage",
        F.expr("tf * coalesce(idf, 1) AS own"),
        F.posexplode_outer("postings").alias("nth", "posting"),
    )
    pair_groups = weighted_df.groupBy(
        "passage", "posting.template", "posting.license", "posting.length"
    )
    return (
        pair_groups.agg(
            F.expr("round(sum(own * posting.weight), 9) AS product"),
            F.expr("sum(if(nth > 0, 0, own * own)) AS squares"),
        )
        .groupBy("passage")
        .agg(
            F.expr("max(struct(product, length, license)) AS best"),
            F.sum("squares").alias("all"),
        )
        .selectExpr(
            "passage", "best.*", "round(best.product / sqrt(all), 6) AS similarity"
        )
        .selectExpr(
            "passage",
            "license",
            "similarity",
            "round(similarity * length, 6) AS evidence",
        )
    )


def _extract_notices(is_license_file: Column) -> Column:
    """Extract lines, comments and paragraphs with license keywords, plus a license file's full text."""

    def find_keyword_segments(texts: Column, delimiter: str) -> Column:
        segments = F.flatten(F.transform(texts, lambda text: F.split(text, delimiter)))
        return F.filter(
            segments, lambda segment: segment.rlike(_LICENSE_KEYWORD_PATTERN)
        )

    full_text = F.array("text")
    candidates = [
        find_keyword_segments(full_text, p)
        for p in (r"\n", _PASSAGE_BREAK_PATTERN, _PARAGRAPH_BREAK_PATTERN)
    ]
    notices = F.array_distinct(
        F.concat(*candidates, F.filter(full_text, lambda _: is_license_file))
    )
    return F.when(
        is_license_file | F.col("text").rlike(_LICENSE_KEYWORD_PATTERN),
        F.array_compact(notices),
    )


def _match_declared_licenses(
    notices_df: DataFrame, templates: DataFrame, min_similarity: float
) -> LookupTable:
    """Find the best match (``own``) for each distinct notice set, matching duplicate notices once."""
    passages_df = (
        notices_df.filter("size(notices) > 0")
        .select("notice_set", F.explode("notices").alias("text"))
        .withColumn("passage", F.unhex(F.sha2("text", 224)))
    )
    distinct_df = passages_df.select("passage", "text").dropDuplicates(["passage"])
    scored_df = match_passages(distinct_df, templates)
    match_lookup = LookupTable(
        scored_df.filter(F.col("similarity") >= min_similarity), ["passage"], "128"
    )
    grouped_matches = match_lookup.attach(
        passages_df.drop("text"), "notice_set", "inner"
    ).groupBy("notice_set")
    best_match_df = grouped_matches.agg(
        F.expr("max(struct(evidence, similarity, license)) AS own")
    )
    return LookupTable(best_match_df, ["notice_set"], "128")


def _resolve_inherited_licenses(files: DataFrame) -> LookupTable:
    """Map each directory to the match (``above``) of the nearest license file in it or an ancestor."""
    license_files = files.filter("is_license_file").groupBy(
        "tree", F.col("directory").alias("ancestor")
    )
    license_files = license_files.agg(
        F.expr("max(struct(own AS finding, path)) AS above")
    )
    ancestors_df = (
        files.select("tree", "directory")
        .distinct()
        .withColumn(
            "depth", F.expr("explode(sequence(1, size(split(directory, '/'))))")
        )
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    )
    nearest_df = (
        LookupTable(
            license_files, ["tree", "ancestor"], "160 + 2 * octet_length(ancestor)"
        )
        .attach(ancestors_df, "directory", "inner")
        .groupBy("tree", "directory")
        .agg(F.max_by("above", "depth").alias("above"))
    )
    return LookupTable(nearest_df, ["tree", "directory"], _DIRECTORY_BYTES)


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the license of each file, given ``doc_id``, ``source``, ``path`` and ``text``.

    Each source is a separate file tree. Notices are extracted from the full text and compared with
    ``templates`` (``license``, ``text``). The match with the highest evidence score is selected, so
    a full license outranks a preceding "All rights reserved"; ties go to the identifier that sorts
    last. A file without a match inherits from the license file in its directory or the nearest
    ancestor. An unmatched license file yields ``NOASSERTION`` and still overrides those higher up.
    A license without a template may be misclassified as a similar one, and a file with several
    licenses is assigned only one.

    Returns ``doc_id``, ``source``, ``path``, ``license``, ``similarity``, ``license_path`` (the
    declaring file) and ``basis``: ``notice``, ``license_file``, ``inherited`` or ``none``.

    A file with null or empty text has no notice but can inherit a license. A file with a null path
    cannot inherit. Files with a null source form their own tree. Duplicate rows are preserved, and
    other columns are ignored.
    """
    path_parts = F.filter(F.split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    filename = F.try_element_at(path_parts, F.lit(-1))
    is_license_file = F.coalesce(filename.rlike(_LICENSE_FILE_PATTERN), F.lit(False))
    notices_df = files.select(
        "doc_id",
        "path",
        F.struct("source").alias("tree"),
        F.array_join(
            F.slice(F.array_prepend(path_parts, ""), 1, F.size(path_parts)), "/"
        ).alias("directory"),
        is_license_file.alias("is_license_file"),
        _extract_notices(is_license_file).alias("notices"),
    )
    hash_input = F.coalesce(F.to_json("notices"), F.col("doc_id").cast("string"))
    notice_set_key = F.unhex(F.sha2(hash_input, 224))
    notices_df = write_scratch(
        notices_df.withColumn("notice_set", notice_set_key), "notices"
    )

    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    matched_df = _match_declared_licenses(notices_df, templates, min_similarity).attach(
        notices_df, "doc_id"
    )
    declares_license = "(own IS NOT NULL OR is_license_file)"
    return (
        _resolve_inherited_licenses(matched_df)
        .attach(matched_df, "doc_id")
        .withColumn(
            "stated",
            F.expr(f"if({declares_license}, struct(own AS finding, path), above)"),
        )
        .selectExpr(
            "doc_id",
            "tree.source",
            "path",
            f"if(stated IS NULL, NULL, nvl(stated.finding.license, '{UNRECOGNISED}')) AS license",
            "stated.finding.similarity",
            "stated.path AS license_path",
            """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'notice'
                    WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS basis""",
        )
    )
