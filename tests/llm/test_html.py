"""Tests for HTML text extraction. The pages and hosts defined here are synthetic."""

import re
from html import unescape
from string import ascii_lowercase

import pytest

from tests.llm.corpora import (
    random_text,
    read_table_rows,
    normalize_rows,
    with_conflicting_columns,
)
from tickloom.llm.html_blocks import parse_page
from tickloom.llm.html_templates import deduce_templates, extract_text
from tickloom.llm.queries import page_texts


def create_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id bigint, url string, html string")


def unmarked_page(number):
    """Return the HTML and expected article text for a page with no semantic markup."""
    title = random_text(4, number)
    paragraphs = [
        random_text(3 if number == 0 else 70, 100 * number + i)
        for i in range(1 + number % 4)
    ]
    paragraphs += ["A line that many articles share."] * (number % 3 == 1)
    body = "".join(
        f"<p>{text}</p>"
        for text in [paragraphs[0], "Sign up for our weekly letter.", *paragraphs[1:]]
    )
    ad = '<div class="k">Half price today.</div>' * (number % 2)
    comments = (
        f'<div class="r"><p>{random_text(400, 8_000 + number)}</p><div>Answer</div></div>'
        * (number % 3)
    )
    html = (
        f'<div class="a"><a href="/">Home</a> <a href="/n">News</a></div><div class="b"><div class="c{number}">'
        f'<h2>{title}</h2>{ad}{body}</div><div class="d">{random_text(30, 7_000 + number)}</div>'
        f'<div class="e">{comments}</div></div><div class="f">All rights reserved. Made in {number} ms.</div>'
    )
    return html, "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n d&amp;lt;&#233;<p>e<br>f", ["a bc d&lt;é", "e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><P title="a>b">1 < 2</P><style>p{}',
            ["1 < 2"],
        ),
        pytest.param(f"a&#{'9' * 5_000};", ["a\ufffd"], id="overlong reference"),
        pytest.param(f"a&#{'0' * 5_000}233;", ["aé"], id="padded reference"),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div></div>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            '<nav>n</nav><p>a<span class="ad">x<span>y</span></span>b<button>z</button></p><p hidden>h',
            ["ab"],
        ),
        (
            "<header>site</header><article><header><h1>t</h2></header>a<footer>f</footer></article>",
            ["t", "a"],
        ),
        (
            '<form><div class="my sidebar"><h1>t</h1><p>long text</p></div></form><form>find</form>',
            ["t", "long text"],
        ),
        (
            "<div><p>a<div><h3>2 Comments</h3><p>b</div><p>Comments<p>c</div>",
            ["a", "Comments", "c"],
        ),
        (
            '<p>a</p><div id="userComments"><article><p>b</p></article></div><a href="cut',
            ["a"],
        ),
    ],
)
def test_parses_blocks_from_edge_case_markup(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_extraction_without_semantic_markup_requires_template(spark):
    htmls, articles = zip(*map(unmarked_page, range(30)))
    pages = create_pages_df(
        spark,
        [(i, f"https://News.example.org:80/{i}", html) for i, html in enumerate(htmls)],
    )
    templates = deduce_templates(pages)
    assert (
        tuple(
            row.text
            for row in extract_text(pages, templates).orderBy("page_id").collect()
        )
        == articles
    )
    assert all(
        row.text != articles[row.page_id]
        for row in extract_text(pages, templates.limit(0)).collect()
    )


def extract_single_host_texts(spark, htmls, **options):
    pages = create_pages_df(
        spark, [(i, f"https://example.org/{i}", html) for i, html in enumerate(htmls)]
    )
    return tuple(
        row.text
        for row in sorted(
            extract_text(pages, deduce_templates(pages), **options).collect()
        )
    )


def test_infers_template_for_rare_layout_among_longer_pages(spark):
    long_pages = [
        (f'<div class="z"><p>{text}</p></div>', text)
        for text in (random_text(900, i) for i in range(571))
    ]
    htmls, articles = zip(*map(unmarked_page, range(30)), *long_pages)
    assert extract_single_host_texts(spark, htmls) == articles


def test_infers_templates_for_many_equally_frequent_layouts(spark):
    pages = list(map(unmarked_page, range(30)))
    htmls = [
        html.replace('class="', f'class="{prefix}')
        for prefix in ascii_lowercase[:25]
        for html, _ in pages
    ]
    articles = tuple(article for _, article in pages) * 25
    assert extract_single_host_texts(spark, htmls) == articles
    assert extract_single_host_texts(spark, htmls, whole_tokens=0) == articles


def test_extracts_every_row_with_large_and_small_templates(spark):
    htmls, articles = zip(*map(unmarked_page, range(30)))
    cases = [(i, "http://a.example/", htmls[i], articles[i]) for i in [*range(30), 5]]
    cases += [
        (i, "http://b.example/", f"<p>{i}</p><div>fixed</div>", str(i))
        for i in range(3)
    ]
    cases += [
        (None, None, "plain text", "plain text"),
        (None, "http://a.example/", None, ""),
    ]
    pages = create_pages_df(spark, [case[:3] for case in cases])
    actual = extract_text(pages, deduce_templates(pages), whole_tokens=6).collect()
    assert normalize_rows(actual) == normalize_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    cases = [
        (f"<div><p>{random_text(50, i)}</p></div>", random_text(50, i))
        for i in range(100)
    ]
    cases += [
        (
            f"<div><p>{random_text(50, 100)}</p><blockquote>a quote</blockquote></div>",
            f"{random_text(50, 100)}\na quote",
        )
    ] * 3
    htmls, articles = zip(*cases)
    assert extract_single_host_texts(spark, htmls) == articles


def test_template_takes_precedence_over_tag_and_attribute_heuristics(spark):
    sectioned_page = (
        '<article><h1>{title}</h1><h2 id="social-impact">Social impact</h2><p>{long}</p><section id="related-work">'
        '<h2>Related work</h2><p>{short}</p></section><div class="share-count">{title} was shared</div></article>',
        "{title}\nSocial impact\n{long}\nRelated work\n{short}",
    )
    layouts = [
        (1, *sectioned_page),
        (5, *sectioned_page),
        (5, '<div>Welcome</div><div class="social"><p>{long}</p></div>', "{long}"),
        (
            5,
            '<article><h1>Teaser</h1><p>{title}</p></article><div class="a"><p>{long}</p></div>',
            "{long}",
        ),
        (
            5,
            "<article><h1>{title}?</h1></article><div><h1>{title}</h1><p>{long}</p></div>",
            "{title}\n{long}",
        ),
        (
            5,
            '<div><p>{short}</p></div><div class="sidebar"><p>{long}</p></div>',
            "{short}",
        ),
        (
            5,
            '<article><h1>t</h1><p>same</p></article><div class="ad">{short}</div>',
            "t\nsame",
        ),
    ]
    cases = []
    for host, (page_count, html, article) in enumerate(layouts):
        for i in range(page_count):
            texts = {
                "title": random_text(4, i),
                "short": random_text(40, 10 + i),
                "long": random_text(300, 20 + i),
            }
            cases.append(
                (
                    len(cases),
                    f"http://{host}.example/",
                    html.format(**texts),
                    article.format(**texts),
                )
            )
    pages = create_pages_df(spark, [case[:3] for case in cases])
    actual = sorted(extract_text(pages, deduce_templates(pages)).collect())
    assert [
        row.url for row, case in zip(actual, cases, strict=True) if row.text != case[3]
    ] == []


def test_handles_edge_case_pages(spark):
    long_text = random_text(90_000, 1)
    shared_text = random_text(100, 2)
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, None, "", ""),
        (None, "not a url", "plain text", "plain text"),
        (4, "http://b.example/", "<div>" * 20_000 + long_text, long_text),
        (
            5,
            "http://c.example/",
            "<main><h1>t</h1><div><p>one two three</p></div></main>",
            "t\none two three",
        ),
        (
            7,
            None,
            "<div>side note</div><div><h1>t</h1><p>one two three</p></div><div>end</div>",
            "t\none two three",
        ),
        (
            8,
            None,
            "<table><tr><td>top<tr><td>side<td><h1>t</h1>one two three<tr><td>end",
            "t\none two three",
        ),
        (
            9,
            None,
            "<div><h1>t</h1><section>one two three</section><section>x</section></div>",
            "t\none two three\nx",
        ),
        *[
            (
                6,
                "http://d.example/",
                "<nav>n</nav><article><h1>t</h1><p>same</p></article>",
                "t\nsame",
            )
        ]
        * 9,
        *(
            (
                10 + i,
                "http://e.example/",
                f"<p>{shared_text}<p>{i}",
                f"{shared_text}\n{i}",
            )
            for i in range(9)
        ),
    ]
    pages = with_conflicting_columns(
        create_pages_df(spark, [case[:3] for case in cases]),
        "host",
        "text",
        "fixed",
        "tokens",
    )
    actual = extract_text(pages, deduce_templates(pages)).collect()
    assert normalize_rows(actual) == normalize_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert (
        extract_text(pages.limit(0), deduce_templates(pages.limit(0))).collect() == []
    )


def test_query_extracts_article_text_blocks(spark, sample_dir):
    expected = []
    for page_id, url, html in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", html, re.S)[1].replace("<b>", ""),
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert normalize_rows(page_texts(spark, sample_dir).collect()) == normalize_rows(
        expected
    )
