import html
import re

import pytest

from tests.llm.sites import NAMING_STYLES, Site
from tests.llm.support import prose, with_clashing_columns
from tests.support import assert_same_rows, read_rows, collect_rows
from tillmark.llm import extraction, queries, templates
from tillmark.llm.markup import parse_page

# Synthetic site layouts, each filled with a title, paragraphs, a menu, a teaser and user comments.
LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1><nav>{menu}</nav></header><div class='cookieBar'>{teaser}</div>"
        "<main><article><header><h1>{title}</h1><p>by someone</p></header>{paragraphs}"
        "<div class='ad-slot'>{teaser}</div><form><label>Mail</label><p>Sign up</p></form>"
        "<section id=comments>{comments}</section></article></main>"
        "<aside><p>{teaser}</p></aside><footer>{teaser}</footer>"
    ),
    "opaque": (
        "<div class=a>{menu}</div><div class=b><div class=c><h1>{title}</h1>{paragraphs}"
        "<p>Liked this? Tell your friends.</p>{comments}</div>"
        "<div class=d><p>{legal}</p><p>{teaser}</p></div></div>"
    ),
    "split": (
        "<div id=top>{menu}</div><div class='page has-sidebar'><div class=l><h1>{title}</h1>"
        "<div class=m>{divs}<div class=n>{menu}</div></div><div class=o>{comments}</div></div>"
        "<div class=r>{teaser}</div></div><div class=z>{legal}</div>"
    ),
    "table": (
        "<form><table><tr><td>{menu}<td><h1>{title}</h1>{paragraphs}<td>{teaser}"
        "<tr><td>All ours since 1999</table></form>"
    ),
    "wrapped": (
        "<div class=a><h1>The Site</h1></div><div class=b><div class=c><h1>{title}</h1></div>"
        "<div class=d><div class=e>{sections}<div class=f><h3>Talk</h3>{comments}</div></div>"
        "<div class=g><p>{teaser}<p>{teaser}<p>{teaser}<p>{teaser}<p>{teaser}</div></div></div>"
    ),
    "sections": (
        "<div class=wrap-sidebar><article><h1>{title}</h1>{sections}</article>"
        "<div class=sidebar>{teaser}</div></div>"
    ),
}


def make_line(seed, num_words):
    return " ".join(prose(seed, num_words).split())


def make_site_page(layout, number):
    """Return the HTML of a page and its expected article text."""
    title = make_line(f"title{number}", 5)
    texts = [
        make_line(f"text{number}.{n}", 12 if number == 1 else 60)
        for n in range(2 + number % 3)
    ]
    comment = "<div class=k><div class=u>{}</div><p>{}</p><div><a href=#>Answer</a></div></div>"
    body = LAYOUTS[layout].format(
        title=title,
        paragraphs="".join(f"<p>{text}</p>" for text in texts),
        divs="".join(f"<div>{text}</div>" for text in texts),
        sections="".join(f"<section><p>{text}</p></section>" for text in texts),
        menu="".join(
            f"<li><a href='/{n}'>{make_line(number + n, 2)}</a>" for n in range(5)
        ),
        teaser=make_line(f"teaser{number}", 15),
        legal=make_line("legal", 300),
        comments="".join(
            comment.format(
                make_line(f"name{number}.{n}", 2), make_line(f"comment{number}.{n}", 40)
            )
            for n in range(number % 5 * 2)
        ),
    )
    return f"<html><head><title>{title}</title></head><body>{body}", "\n".join(
        [title, *texts]
    )


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n\t c<b>d</b></p><P>e<br/>f",
            "a &lt; b é cd\ne\nf",
        ),
        (
            "<script>x='</p>'</script><!-- <p>no</p> --><p title='a>b'>1 < 2<style>p{}",
            "1 < 2",
        ),
        (
            "<article><p>a<span hidden>no</span> <button><i>no</i></button>b</article>",
            "a b",
        ),
        (
            "<article><ul><li>a<li><a href=x>b</a></ul><table><tr><td>c<td>d</table>",
            "a\nb\nc\nd",
        ),
        (
            "<nav>menu</nav><article></article><div class=ad>buy</div><footer>end</footer>",
            "",
        ),
        ("<div style='display: none'>no</div></div></p>plain <a href='x", "plain"),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000, "deep \N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(7),
)
def test_extracts_main_text_without_template(source, text):
    assert (
        extraction.main_text(parse_page(source.encode()), extraction.Template()) == text
    )


def test_extracts_articles_from_every_layout(spark, no_broadcasts):
    cases = [
        (f"https://{name}.test/{n}", *make_site_page(name, n))
        for name in LAYOUTS
        for n in range(8)
    ]
    pages_df = create_pages_df(
        spark, [(n, url, page) for n, (url, page, _) in enumerate(cases)]
    )
    actual = dict(extraction.extract_articles(pages_df).select("url", "text").collect())
    assert actual == {url: article for url, _, article in cases}


def test_templates_extract_articles_for_every_naming_style(spark):
    cases = [
        Site(style, seed).page(n)
        for style in NAMING_STYLES
        for seed in range(12)
        for n in range(30)
    ]
    pages_df = create_pages_df(
        spark, [(n, url, page) for n, (url, page, _) in enumerate(cases)]
    )
    actual = dict(extraction.extract_articles(pages_df).select("url", "text").collect())
    assert [url for url, _, article in cases if actual[url] != article] == []


@pytest.mark.parametrize("naming", NAMING_STYLES)
def test_single_page_extraction_preserves_all_article_lines(naming):
    for seed in range(100):
        _, page, article = Site(naming, seed).page(0)
        text = extraction.main_text(parse_page(page.encode()), extraction.Template())
        assert set(article.split("\n")) <= set(text.split("\n"))
        assert text == article or naming in ("opaque", "bare")


def test_short_tables_and_lead_with_link_are_not_boilerplate(spark):
    def make_page(n):
        lead = make_line(f"lead{n}", 40)
        text = make_line(n, 90)
        cells = [f"{n}.{i}" for i in range(n % 3 + 1)]
        table = "<div class=t><table><thead><tr><th>{0}</thead><tbody><tr><td>{0}</table></div>"
        body = f"<div class=l>{lead} <a href=/>here</a></div><p>{text}</p>"
        markup = (
            f"<article><h1>{n}</h1>{body}{''.join(map(table.format, cells))}</article>"
        )
        return markup, "\n".join([str(n), f"{lead} here", text, *sorted(2 * cells)])

    pages_df = create_pages_df(
        spark, [(n, "//tables.test", make_page(n)[0]) for n in range(6)]
    )
    articles_df = extraction.extract_articles(pages_df).select("page_id", "text")
    assert_same_rows(articles_df, [(n, make_page(n)[1]) for n in range(6)])


def test_equivalence_classes_share_occurrence_vector_and_order(spark):
    def make_page(n):
        headings = "<h2>x</h2><h3>y</h3>" if n % 2 else "<h3>y</h3><h2>x</h2>"
        records = "<dl><dt>Name</dt></dl>" * (n + 1)
        return f"<div>Hello</div>{records}<p>text {n}</p>{headings if n else ''}"

    rows = [(n, f"HTTP://user@Site.test:80/{n}", make_page(n)) for n in range(6)]
    templates_df = templates.infer_templates(
        create_pages_df(spark, [*rows, (9, "//rare.test", make_page(1))])
    )
    classes_df = (
        templates_df.groupBy("host", "class", "support", "occurrences")
        .count()
        .drop("class")
    )
    assert_same_rows(classes_df, [("site.test", 6, 6, 4), ("site.test", 6, 21, 3)])


def test_sample_page_text_matches_article_elements(spark, sample_tables):
    expected = []
    for row in read_rows(sample_tables, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.S)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(queries.page_articles(spark, str(sample_tables)), expected)


def test_handles_edge_case_rows_and_hosts_with_duplicate_pages(spark):
    (page, article), long_text = make_site_page("semantic", 0), make_line(1, 200_000)
    cases = [
        (None, None, None, ""),
        (1, "", "", ""),
        (2, "no address", f"<p>{long_text}", long_text),
    ]
    cases += [(3, "http://copies.test/", page, article)] * 9
    cases += [
        (
            n,
            "//near.test",
            f"<article><p>{long_text[:500]}.<p>{n}</article>",
            f"{long_text[:500]}.\n{n}",
        )
        for n in range(10, 19)
    ]
    pages_df = with_clashing_columns(
        create_pages_df(spark, [c[:3] for c in cases]), "host text tokens"
    )
    articles_df = extraction.extract_articles(pages_df)
    assert articles_df.columns[3:] == ["host", "tokens", "text"]
    assert_same_rows(articles_df.drop("host", "tokens"), cases)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(extraction.extract_articles(create_pages_df(spark, []))) == []
