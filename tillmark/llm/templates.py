"""Infer each host's page template (based on Arasu and Garcia-Molina, 2003).

A token is an element or text block together with its path in the page. Its occurrence vector holds
its count on each of the host's pages. Tokens with the same vector form an equivalence class, and
frequent, consistently ordered classes are attributed to the template.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.frames import (
    LookupTable,
    make_rowwise_udf,
    to_utf8_bytes,
    write_scratch,
)
from tillmark.llm.markup import CONTAINER_TAGS, Element, Page, parse_page

MIN_SUPPORT = 3
MIN_SHARE = 0.05

_ORDERED_SHARE = 0.9
_TOKEN_TYPE = "token long, parent long, is_text boolean, occurrences long, prose long"


def extract_host(url: str = "url") -> Column:
    """Extract the lower-case host from a URL, or an empty string if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit(""))


def map_text_containers(page: Page) -> dict[Element, Element]:
    """Map each element to the container that its text is attributed to.

    Sibling containers that share a token and each wrap one text count as their parent's paragraphs.
    """
    leaf_counts = Counter()
    for element in reversed(page.elements):
        leaf_counts[element.parent] += max(1, leaf_counts[element])
    sibling_counts = Counter(
        (element.parent, element.token) for element in page.elements
    )
    containers = {page.elements[0]: page.elements[0]}
    for element in page.elements[1:]:
        is_paragraph = (
            leaf_counts[element] <= 1
            and sibling_counts[element.parent, element.token] > 1
        )
        is_container = element.tag in CONTAINER_TAGS and (
            element.tag == "article" or not is_paragraph
        )
        containers[element] = element if is_container else containers[element.parent]
    return containers


def _tokenize_page(page: Page) -> list[tuple[int, ...]]:
    """Return a page's distinct tokens: elements first, then text blocks, each in document order."""
    containers = map_text_containers(page)
    tokens = {0: [0, 0, False, 1, 0]}
    for element in page.elements[1:]:
        tokens.setdefault(
            element.token, [element.token, element.parent.token, False, 0, 0]
        )[3] += 1
    for block in page.blocks:
        container_token = containers[block.element].token
        entry = tokens.setdefault(
            block.token, [block.token, container_token, True, 0, 0]
        )
        entry[3] += 1
        entry[4] += block.prose
        tokens[container_token][4] += block.prose
    return list(map(tuple, tokens.values()))


def _page_tokens(pages: DataFrame) -> DataFrame:
    tokenize_udf = make_rowwise_udf(
        lambda html: _tokenize_page(parse_page(html)), f"array<struct<{_TOKEN_TYPE}>>"
    )
    tokenized = pages.select(
        extract_host().alias("host"),
        F.xxhash64("url", "html").alias("page"),
        tokenize_udf(to_utf8_bytes("html")).alias("tokens"),
    )
    exploded = write_scratch(tokenized, "outlines").select(
        "host", "page", F.posexplode("tokens")
    )
    return exploded.select("host", "page", "pos", "col.*")


def infer_templates(
    pages: DataFrame, min_support: int = MIN_SUPPORT, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return the tokens in each host's valid equivalence classes, inferred from all of its pages.

    A class is valid if it contains markup, appears on at least ``min_support`` pages and
    ``min_share`` of the host's pages, and has the same token order on at least 90% of them. This
    bounds a template at ``1 / min_share`` times the average tokens per page, for any page count.

    Each row has ``host``, ``class``, ``token``, the enclosing ``parent`` token, ``is_text``,
    ``support`` (page count), ``occurrences``, and the amount of ``prose`` the token contains.
    ``recurring`` is the portion of that prose from texts on at least ``min_support`` pages, whether
    or not they belong to a valid class, such as ads that rotate through one container.
    """
    tokens = _page_tokens(pages)
    token_stats = tokens.groupBy("host", "token").agg(
        F.min("parent").alias("parent"),
        F.min("is_text").alias("is_text"),
        F.count("*").alias("support"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("prose").alias("prose"),
        # Equal vectors have equal hash sums, so the full vectors never need to be collected.
        F.sum(F.hash("page", "occurrences")).alias("vector"),
    )
    supported = write_scratch(
        token_stats.filter(F.col("support") >= min_support), "tokens"
    )
    page_counts = LookupTable(
        supported.filter("token = 0").selectExpr("host", "support AS pages"), ["host"]
    )
    frequent = (
        page_counts.attach(supported, "token")
        .filter(F.col("support") >= min_share * F.col("pages"))
        .withColumn("class", F.xxhash64("host", "vector", "support", "occurrences"))
    )

    class_lookup = LookupTable(
        frequent.select("host", "token", "class"), ["host", "token"], "96"
    )
    valid_classes = (
        class_lookup.attach(tokens, "page", "inner")
        .groupBy("class", "page")
        .agg(
            F.expr(
                "xxhash64(sort_array(collect_set(struct(pos, token))).token) AS sequence"
            ),
            F.bool_and("is_text").alias("only_text"),
        )
        .filter("NOT only_text")
        .groupBy("class", "sequence")
        .count()
        .groupBy("class")
        .agg((F.max("count") / F.sum("count")).alias("ordered"))
        .filter(F.col("ordered") >= _ORDERED_SHARE)
    )
    template_tokens = LookupTable(valid_classes, ["class"]).attach(
        frequent, "token", "inner"
    )
    texts_by_parent = supported.filter("is_text").groupBy(
        "host", F.col("parent").alias("token")
    )
    recurring = texts_by_parent.agg(F.sum("prose").alias("recurring"))
    token_columns = ("parent", "is_text", "support", "occurrences", "prose")
    return template_tokens.join(recurring, ["host", "token"], "left").select(
        "host",
        "class",
        "token",
        *token_columns,
        F.zeroifnull("recurring").alias("recurring"),
    )
