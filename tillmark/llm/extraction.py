"""Extract the main text of web pages using per-host templates.

A template identifies fixed text, repeated records such as comments, and the amount of variable
prose in each slot across the host. The slot with the most variable prose is the article. For slots
that the template does not cover, or hosts with too few pages to infer one, the page's own prose is
used instead. Tag and class name heuristics apply in both cases.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm import templates
from tillmark.llm.frames import LookupTable, pack_columns, unpack_columns, to_utf8_bytes
from tillmark.llm.markup import CONTAINER_TAGS, Block, Element, Page, parse_page

# Tags and class/id/role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar "
    "header masthead topbar banner footer contentinfo copyright "
    "sidebar aside complementary widget related recommended trending share sharing social "
    "notice alert cookie cookies consent gdpr popup modal dialog "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "newsletter subscribe signup login search comment comments reply replies".split()
)

_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_HEADER_SIGNALS = {"header"}
_TABLE_TAGS = ("table", "thead", "tbody", "tr", "figure")
_WRAPPER_TAGS = ("div", "section", "ul")
_STRUCTURED_CONTENT_TAGS = ("caption", "th", "td", "pre", "figcaption")
# To rule out coincidence, text inside an article must appear on this many pages to count as fixed.
_HIGH_CONFIDENCE_SUPPORT = 5
_FIXED_TEXT_WEIGHT = 0.1
_LANDMARK_WEIGHT = 4
_LEAD_BLOCKS = 4
_PARAGRAPH_CHARS = 80
_BYLINE_CHARS = 40
_SLOGAN_CHARS = 160
_RECORD_FIELDS = 2
_WRAPPER_PROSE_THRESHOLD = 0.4
_BOILERPLATE_RATIO = 0.8


@dataclass
class Template:
    """A host's page template, built from its hierarchy of valid equivalence classes.

    ``prose`` maps slots to their mean variable prose length, and ``fixed`` maps fixed texts to
    their support. ``records`` are elements that repeat with the same fields, and ``lists`` are
    their ancestors. ``constant`` slots contain mostly fixed text, and ``stock`` slots contain
    mostly text that also appears on other pages.
    """

    prose: dict[int, float] = field(default_factory=dict)
    fixed: dict[int, int] = field(default_factory=dict)
    records: set[int] = field(default_factory=set)
    lists: set[int] = field(default_factory=set)
    constant: set[int] = field(default_factory=set)
    stock: set[int] = field(default_factory=set)


def build_template(tokens: Iterable[dict]) -> Template:
    """Build a template from the root down, skipping classes nested inside an invalid class."""
    children_by_parent: dict[int | None, list[dict]] = {}
    for token in tokens:
        children_by_parent.setdefault(
            token["parent"] if token["token"] else None, []
        ).append(token)
    reachable = list(children_by_parent.get(None, ()))
    for token in reachable:
        reachable.extend(children_by_parent.get(token["token"], ()))

    template, field_counts = Template(), Counter()
    for token in reversed(reachable):
        token_id, children = token["token"], children_by_parent.get(token["token"], ())
        if token["is_text"]:
            template.fixed[token_id] = token["support"]
            continue
        fixed_chars = sum(child["prose"] for child in children if child["is_text"])
        variable_chars = token["prose"] - fixed_chars
        template.prose[token_id] = (
            variable_chars + _FIXED_TEXT_WEIGHT * fixed_chars
        ) / token["occurrences"]
        if fixed_chars > variable_chars:
            template.constant.add(token_id)
        if token["recurring"] > _BOILERPLATE_RATIO * token["prose"]:
            template.stock.add(token_id)
        field_counts[token_id] = sum(
            1 + field_counts[t["token"]]
            for t in children
            if t["class"] == token["class"]
        )
        if (
            token["occurrences"] > token["support"]
            and field_counts[token_id] >= _RECORD_FIELDS
        ):
            template.records.add(token_id)
        if any(
            t["token"] in template.records or t["token"] in template.lists
            for t in children
        ):
            template.lists.add(token_id)
    return template


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _collect_subtrees(
    page: Page, predicate: Callable[[Element], object]
) -> set[Element]:
    """Return the elements that match ``predicate`` and all their descendants."""
    matched: set[Element] = set()
    for element in page.elements:
        if element.parent in matched or predicate(element):
            matched.add(element)
    return matched


def _sum_by_subtree(page: Page, values: Iterable[tuple[Element, int]]) -> Counter:
    """Sum the values over each element and its descendants."""
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _get_boilerplate_signals(element: Element) -> set[str]:
    signals = {"hidden"} if element.hidden else {element.tag} & BOILERPLATE_TAGS
    if element.names:
        words = _WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", element.names))
        signals |= BOILERPLATE_WORDS.intersection(map(str.lower, words))
    return signals


def _find_candidate_blocks(page: Page) -> tuple[list[Block], set[Element]]:
    """Return the candidate article blocks and the boilerplate elements."""
    signals = {
        element: found
        for element in page.elements
        if (found := _get_boilerplate_signals(element))
    }
    # An element that wraps the headline and most of the prose is not boilerplate, whatever its name.
    prose_chars = _sum_by_subtree(
        page, ((block.element, block.prose) for block in page.blocks)
    )
    headline_counts = _sum_by_subtree(
        page, ((e, 1) for e in page.elements if e.tag in ("h1", "main"))
    )
    for element in list(signals):
        if (
            headline_counts[element]
            and 2 * prose_chars[element] > prose_chars[page.elements[0]]
        ):
            if signals[element] != _HEADER_SIGNALS:
                del signals[element]

    boilerplate = _collect_subtrees(page, signals.get)
    non_header_boilerplate = _collect_subtrees(
        page, lambda e: signals.get(e, _HEADER_SIGNALS) != _HEADER_SIGNALS
    )
    blocks = [
        block
        for block in page.blocks
        if block.element
        not in (
            non_header_boilerplate
            if block.element.tag in _HEADING_TAGS
            else boilerplate
        )
    ]
    return blocks, boilerplate


def _find_headline_and_lead(
    blocks: list[Block], boilerplate: set[Element], template: Template
) -> list[Block]:
    """Return the page-specific headline and the lead paragraph shortly after it."""
    variable_blocks = (
        b
        for b in blocks
        if b.token not in template.fixed and b.element not in boilerplate
    )
    headline = next(
        (block for block in variable_blocks if block.element.tag == "h1"), None
    )
    lead_candidates = islice(variable_blocks, _LEAD_BLOCKS)
    lead = next(
        (block for block in lead_candidates if block.prose >= _PARAGRAPH_CHARS), None
    )
    return [block for block in (headline, lead) if block]


def _find_main_slots(
    page: Page, blocks: list[Block], boilerplate: set[Element], template: Template
) -> list[Element]:
    """Return the elements of the slot that scores highest on variable prose per occurrence."""
    slots = templates.map_text_containers(page)
    instances: dict[int, list[Element]] = {}
    for element in page.elements:
        if slots[element] is element and element not in boilerplate:
            instances.setdefault(element.token, []).append(element)
    page_prose_chars = Counter()
    for block in blocks:
        page_prose_chars[slots[block.element].token] += block.prose
    landmarks = _collect_subtrees(
        page, lambda element: element.tag in ("article", "main")
    )
    intro_slots = {
        slots[block.element]
        for block in _find_headline_and_lead(blocks, boilerplate, template)
    }

    def score_slot(token: int) -> float:
        first = instances[token][0]
        mean_prose_chars = template.prose.get(
            token, page_prose_chars[token] / len(instances[token])
        )
        num_signals = (
            0
            if token in template.records
            else (first in landmarks) + (first in intro_slots)
        )
        return mean_prose_chars * _LANDMARK_WEIGHT**num_signals

    return instances[max(instances, key=score_slot)]


def _get_first_blocks(blocks: list[Block]) -> dict[Element, Block]:
    """Map each element that contains text to the first block in its subtree."""
    first_blocks: dict[Element, Block] = {}
    for block in blocks:
        unseen = takewhile(
            lambda element: element not in first_blocks, _iter_ancestors(block.element)
        )
        first_blocks.update(dict.fromkeys(unseen, block))
    return first_blocks


def _find_records(
    page: Page, blocks: list[Block], main_slot_counts: Counter, template: Template
) -> set[Element]:
    """Find comments and teasers: template records, and text with a byline after the main slot.

    Chapters, tables and code listings also repeat with the same fields, so they are excluded based
    on their first block.
    """
    first_blocks = _get_first_blocks(blocks)
    block_counts = _sum_by_subtree(page, ((b.element, 1) for b in blocks))
    slots = templates.map_text_containers(page)
    trailing_blocks = set(
        takewhile(
            lambda block: not main_slot_counts[slots[block.element]], reversed(blocks)
        )
    )

    def is_record(element: Element) -> bool:
        if (
            main_slot_counts[element]
            or element not in first_blocks
            or element.tag in _TABLE_TAGS
        ):
            return False
        first = first_blocks[element]
        subheading_tags = ("h2", "h3") if element.tag == "section" else ("h2",)
        if (
            first.element.tag in (*subheading_tags, *_STRUCTURED_CONTENT_TAGS)
            and first.prose
        ):
            return False
        has_byline = first.element.tag == "div" and len(first.text) < _BYLINE_CHARS
        is_comment = (
            element.tag == "div"
            and block_counts[element] > 1
            and has_byline
            and first in trailing_blocks
        )
        return is_comment or element.token in template.records

    return _collect_subtrees(page, is_record)


def _find_embedded_boilerplate(
    page: Page, blocks: list[Block], main_slots: list[Element], template: Template
) -> set[Element]:
    """Find records and wrappers of records, links or ads, unless they contain the main slot."""
    main_slot_counts = _sum_by_subtree(page, ((element, 1) for element in main_slots))
    records = _find_records(page, blocks, main_slot_counts, template)
    non_record_blocks = [block for block in blocks if block.element not in records]
    prose_chars = _sum_by_subtree(
        page, ((block.element, block.prose) for block in non_record_blocks)
    )
    bare_chars = _sum_by_subtree(
        page,
        (
            (b.element, b.prose)
            for b in non_record_blocks
            if b.element.tag in CONTAINER_TAGS
        ),
    )
    total_chars = _sum_by_subtree(
        page, ((block.element, len(block.text)) for block in blocks)
    )
    headline_counts = _sum_by_subtree(
        page, ((b.element, 1) for b in non_record_blocks if b.element.tag == "h1")
    )
    variable_blocks = (
        b for b in non_record_blocks if b.prose and b.token not in template.fixed
    )
    content_counts = _sum_by_subtree(
        page,
        ((b.element, 1) for b in variable_blocks if b.element.tag not in _HEADING_TAGS),
    )
    uses_paragraphs = 2 * bare_chars[main_slots[0]] < prose_chars[main_slots[0]]
    # If the host duplicates whole articles, the wrappers inside them recur too, so ignore this signal.
    recurring_slots = () if main_slots[0].token in template.stock else template.stock

    def is_boilerplate_wrapper(element: Element) -> bool:
        is_plain_list = element.tag == "ul" and not element.names
        if (
            element.tag not in _WRAPPER_TAGS
            or is_plain_list
            or main_slot_counts[element]
        ):
            return False
        is_empty_list = element.token in template.lists and not content_counts[element]
        is_linked_line = (
            bare_chars[element]
            == prose_chars[element]
            < total_chars[element]
            < _SLOGAN_CHARS
        )
        is_slogan = uses_paragraphs and is_linked_line
        is_noise = not headline_counts[element] and (
            is_empty_list or is_slogan or element.token in recurring_slots
        )
        return (
            is_noise
            or prose_chars[element] < _WRAPPER_PROSE_THRESHOLD * total_chars[element]
        )

    return records | _collect_subtrees(page, is_boilerplate_wrapper)


def _find_preceding_headline(
    page: Page,
    preceding_blocks: list[Block],
    scope: Element,
    boilerplate: set[Element],
    template: Template,
) -> list[Block]:
    """Find the headline and lead that precede an article whose ``scope`` has no headline."""
    candidates = [
        block for block in preceding_blocks if block.token not in template.fixed
    ]
    if not template.prose:
        # Without a template, only position distinguishes a headline from the site name.
        parent_subtree = _collect_subtrees(
            page, lambda element: element is scope.parent
        )
        site_boilerplate = (
            boilerplate if scope.parent and scope.parent.tag == "body" else ()
        )
        candidates = [
            b
            for b in candidates
            if b.element in parent_subtree and b.element not in site_boilerplate
        ]
    headline_indices = [
        i for i, block in enumerate(candidates) if block.element.tag == "h1"
    ]
    if not headline_indices:
        return []
    headline, *rest = candidates[headline_indices[-1] :]
    siblings = (
        block for block in rest if block.element.parent is headline.element.parent
    )
    return [
        headline,
        *(b for b in siblings if b.element.tag == "p" and b.prose >= _PARAGRAPH_CHARS),
    ]


def main_text(page: Page, template: Template) -> str:
    """Return the article text of a page, one block per line."""
    blocks, boilerplate = _find_candidate_blocks(page)
    main_slots = _find_main_slots(page, blocks, boilerplate, template)
    main_slot_counts = _sum_by_subtree(page, ((element, 1) for element in main_slots))
    common_ancestor = next(
        e
        for e in _iter_ancestors(main_slots[0])
        if main_slot_counts[e] == len(main_slots)
    )
    scope = next(
        (e for e in _iter_ancestors(common_ancestor) if e.tag == "article"),
        common_ancestor,
    )

    article_elements = _collect_subtrees(page, lambda element: element is scope)
    if any(
        e.tag in _WRAPPER_TAGS or e.token in template.records
        for e in article_elements
        if not main_slot_counts[e]
    ):
        article_elements -= _find_embedded_boilerplate(
            page, blocks, main_slots, template
        )
    if scope.tag in ("", "html", "body"):
        article_elements -= boilerplate
    article = [block for block in blocks if block.element in article_elements]
    # A mostly fixed main slot indicates a duplicated article, so its fixed text must be kept.
    if main_slots[0].token not in template.constant:
        article = [
            b
            for b in article
            if template.fixed.get(b.token, 0) < _HIGH_CONFIDENCE_SUPPORT
        ] or article
    if article and all(block.element.tag != "h1" for block in article):
        preceding_blocks = blocks[: blocks.index(article[0])]
        article = (
            _find_preceding_headline(
                page, preceding_blocks, scope, boilerplate, template
            )
            + article
        )
    return "\n".join(block.text for block in article)


def extract_articles(
    pages: DataFrame,
    min_support: int = templates.MIN_SUPPORT,
    min_share: float = templates.MIN_SHARE,
) -> DataFrame:
    """Extract the article from each row's ``html`` into ``text``, replacing that column if present.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines in document order.

    Null pages, empty pages and pages without an article yield an empty string. Pages whose ``url``
    has no host are grouped as one host. Ties between slots go to the first. Duplicate rows are
    preserved.
    """
    tokens_df = templates.infer_templates(pages, min_support, min_share)
    host_tokens_df = tokens_df.groupBy("host").agg(
        F.expr("collect_list(struct(* EXCEPT (host))) AS tokens")
    )
    template_lookup = LookupTable(host_tokens_df, ["host"], "96 + 80 * size(tokens)")

    def extract_batch(
        hosts: pa.Array, host_tokens: pa.Array, htmls: pa.Array
    ) -> pa.Array:
        texts, template_cache = [], {}
        for host, tokens, html in zip(hosts.to_pylist(), host_tokens, htmls):
            if host not in template_cache:
                template_cache[host] = build_template(tokens.as_py() or ())
            texts.append(main_text(parse_page(html.as_py()), template_cache[host]))
        return pa.array(texts, pa.string())

    joined_df = template_lookup.attach(
        pack_columns(pages, host=templates.extract_host()),
        F.struct("row.url", "row.html"),
    )
    text = F.arrow_udf(extract_batch, "string")(
        "host", "tokens", to_utf8_bytes("row.html")
    )
    return unpack_columns(joined_df.withColumn("text", text), "text")
