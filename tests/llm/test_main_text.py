"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re
from itertools import compress

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.main_text import extract_main_text, main_text
from tests.llm.support import read_snapshot_rows
from tests.support import assert_rows, frame

LONG_TEXT = (
    "The keeper of the light wrote in the log that it was a calm night at sea. " * 3
    + "End."
)
MEDIUM_TEXT = (
    "It was the first of many letters that she sent to the harbour master in that year."
)
MENU_HTML = "<ul>" + '<li><a href="/a">Section of the site</a>' * 5 + "</ul>"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"{MENU_HTML}<h1>Log</h1><p>{LONG_TEXT}<p>Yes.<p>{LONG_TEXT}<p>Bye{MENU_HTML}",
            ["Log", LONG_TEXT, "Yes.", LONG_TEXT],
        ),
        (
            f"<div>Sign in</div><div>{LONG_TEXT}</div><div>{MEDIUM_TEXT}</div><div>© Us</div>",
            [LONG_TEXT, MEDIUM_TEXT],
        ),
        (f"<p>{LONG_TEXT}{MENU_HTML}<p>{MEDIUM_TEXT}{MENU_HTML}", [LONG_TEXT]),
        (f"<p>{LONG_TEXT}<p>{'cheap widgets gadgets ' * 20}", [LONG_TEXT]),
        (f"{MENU_HTML}<p>{MEDIUM_TEXT}{MENU_HTML}", [MEDIUM_TEXT]),
        (f'<p>{LONG_TEXT}<p><a href="/x">{LONG_TEXT}</a>', [LONG_TEXT]),
        (
            f"<div>Sign in</div><div><p>Hi.<p>{LONG_TEXT}<ul><li>Bye.</div><p>© Us",
            ["Hi.", LONG_TEXT, "Bye."],
        ),
        (
            f"<table><tr><td>{MENU_HTML}<td>{LONG_TEXT}<br><br>{LONG_TEXT}</table>",
            [LONG_TEXT, LONG_TEXT],
        ),
    ],
)
def test_pages_without_semantic_tags_use_block_classification(page, blocks):
    assert main_text(page).split("\n") == blocks


@pytest.mark.parametrize(
    "furniture",
    [
        "<aside>{}</aside>",
        "<footer><p>{}</footer>",
        "<header>{}</header>",
        "<form><p>{}</form>",
        '<div class="cookie-notice">{}</div>',
        '<section id="userComments"><article>{}</article></section>',
        '<div role="navigation">{}</div>',
        '<div style="display: none">{}</div>',
        "<script>'</p>{}'</script>",
        "<!-- <p>{} -->",
    ],
)
def test_removes_boilerplate_even_if_it_contains_prose(furniture):
    for page in (
        "<p>{0}</p>{1}<p>{0}</p>",
        "<article><p>{0}</p>{1}<p>{0}</p></article>",
    ):
        text = main_text(
            page.format(LONG_TEXT, furniture.format("Not this. " + LONG_TEXT))
        )
        assert text == f"{LONG_TEXT}\n{LONG_TEXT}"


def test_keeps_short_and_malformed_blocks_inside_article_tag():
    page = (
        f'<body class="has-sidebar nav-open"><div>{LONG_TEXT}</div><article class="tag-cookies">'
        "<header><h1>A &amp; B</h1><p>By someone</header><p><b>un<i>closed<br>line"
        "<p> x\n\t y&nbsp;&#x1F600; &lt;b&gt; &amp;amp;<ul><li>one<li>two</ul></span><pre>a  |  b"
    )
    expected = ["A & B", "unclosed line", "x y 😀 <b> &amp;", "one", "two", "a | b"]
    assert main_text(page).split("\n") == expected


def test_prefers_article_over_rest_of_main_element():
    page = (
        '<div class="content-sidebar-wrap"><main><h1>Title</h1><article><p>Text.'
        f"<article>{LONG_TEXT}</article></article><div>{LONG_TEXT}</div></main></div>"
    )
    assert main_text(page) == "Title\nText."


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (f"<p>{LONG_TEXT}<p>© Us. {MEDIUM_TEXT}", [LONG_TEXT]),
        (f"<p>We use cookies. {MEDIUM_TEXT}<p>{LONG_TEXT}", [LONG_TEXT]),
        (
            f"<p>{LONG_TEXT}<p>© Us. {MEDIUM_TEXT}<p>{LONG_TEXT}",
            [LONG_TEXT, f"© Us. {MEDIUM_TEXT}", LONG_TEXT],
        ),
        (
            f"<p>{LONG_TEXT}<h2>2 Comments</h2><h4>Ann</h4><p>{LONG_TEXT}<p>{LONG_TEXT}",
            [LONG_TEXT],
        ),
        (
            f"<h2>Related posts</h2><p>{MEDIUM_TEXT}<h2>Log</h2><p>{LONG_TEXT}",
            ["Log", LONG_TEXT],
        ),
        (
            f"<article><p>A.<div><h3>Comments (1)</h3><p>{LONG_TEXT}</div><p>B.",
            ["A.", "B."],
        ),
        (
            f"<article><p>A.<h2>Comments</h2><p>{LONG_TEXT}",
            ["A.", "Comments", LONG_TEXT],
        ),
    ],
)
def test_detects_notices_and_comments_by_text_pattern(page, blocks):
    assert main_text(page).split("\n") == blocks


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (f"<div>{MEDIUM_TEXT}</div><div><h1>Log</h1><p>Calm.</div>", ["Log", "Calm."]),
        (
            f"<div><h1>Log</h1><p>{LONG_TEXT}<p>{LONG_TEXT}</div><div><p>{LONG_TEXT}</div>",
            ["Log", LONG_TEXT, LONG_TEXT],
        ),
        (f"<p>{MEDIUM_TEXT}<h1>Log</h1><p>{LONG_TEXT}", ["Log", LONG_TEXT]),
        (f"<p>{LONG_TEXT}<h1>Log</h1><p>{LONG_TEXT}", [LONG_TEXT, "Log", LONG_TEXT]),
        (
            f"<div><h1>Log</h1><p>{MEDIUM_TEXT}</div><div><p>{LONG_TEXT}</div>",
            ["Log", MEDIUM_TEXT, LONG_TEXT],
        ),
        (
            f"<div><h1>Site</h1><p>Motto</div>{MENU_HTML}<div><p>{MEDIUM_TEXT}<p>{MEDIUM_TEXT}</div>",
            [MEDIUM_TEXT] * 2,
        ),
        (
            f"<div><h1>Log</h1><p>Calm.<div>{LONG_TEXT}</div></div>",
            ["Log", "Calm.", LONG_TEXT],
        ),
        (
            "<main><div><h1>Log</h1><p>Day 1</div><div><p>Calm.</div>",
            ["Log", "Day 1", "Calm."],
        ),
    ],
)
def test_headline_delimits_untagged_article_unless_content_is_elsewhere(page, blocks):
    assert main_text(page).split("\n") == blocks


@pytest.mark.parametrize(
    "page",
    [
        "<main>{story}</main>{teaser}",
        "<main>{story}{teaser}</main>",
        "{teaser}<main>{story}</main>",
        "<div>{story}</div>{teaser}",
        "{teaser}<div>{story}</div>",
    ],
)
def test_teaser_in_article_tag_does_not_replace_main_content(page):
    teaser = (
        '<article><h3><a href="/next">Storm</a></h3><p>More from the coast.</article>'
    )
    for paragraphs in (
        [LONG_TEXT],
        [MEDIUM_TEXT, MEDIUM_TEXT],
        [LONG_TEXT, "Yes.", LONG_TEXT],
    ):
        story = "<p>".join(["<h1>Log</h1>", *paragraphs])
        text = main_text(page.format(story=story, teaser=teaser))
        assert text.split("\n") == ["Log", *paragraphs]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<article><h1>Log</h1></article><div><p>{LONG_TEXT}<p>{LONG_TEXT}</div>",
            ["Log", LONG_TEXT, LONG_TEXT],
        ),
        (
            f"<article><p>{MEDIUM_TEXT}</article><div>{LONG_TEXT}</div>",
            [MEDIUM_TEXT, LONG_TEXT],
        ),
        (
            f"<main><p>We use cookies. {MEDIUM_TEXT}<h1>Log</h1><p>{LONG_TEXT}",
            ["Log", LONG_TEXT],
        ),
        (
            f"<article><p>{LONG_TEXT}<div><p>We use cookies. {MEDIUM_TEXT}</div>",
            [LONG_TEXT],
        ),
        (
            f"<main><p>{LONG_TEXT}<div>Advertisement</div><p>Yes.<p>{LONG_TEXT}",
            [LONG_TEXT, "Yes.", LONG_TEXT],
        ),
        (
            f"<main><p>{LONG_TEXT}<div>Yes.</div><p>{LONG_TEXT}<div>Back to top</div>",
            [LONG_TEXT, "Yes.", LONG_TEXT],
        ),
        (
            f"<main><div>Print</div><p>{LONG_TEXT}<table><tr><td>Wind<td>3</table>",
            [LONG_TEXT, "Wind", "3"],
        ),
    ],
)
def test_pages_with_semantic_tags_also_use_block_classification(page, blocks):
    assert main_text(page).split("\n") == blocks


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap"><article>{story}</article>{beside}</div>',
        '<div class="site right-sidebar"><article>{story}</article>{beside}</div>',
        '<article class="post comments-open">{story}</article>{beside}',
        "<form><div>{story}</div>{beside}</form>",
        '<form><div class="page search-enabled"><div>{story}</div></div></form>{beside}',
    ],
)
def test_keeps_article_container_with_boilerplate_tag_or_class(layout):
    boilerplate = (
        f'<div class="sidebar">{MENU_HTML}<p>About us. {LONG_TEXT}</div><form><p>Write to us. {MEDIUM_TEXT}</form>'
        f'<div id="comments">{f"<div class=comment-content><p>I agree. {LONG_TEXT}</div>" * 9}</div>'
    )
    for title, paragraphs in (
        (["Log"], [LONG_TEXT, "Yes.", LONG_TEXT]),
        (["Log"], [MEDIUM_TEXT]),
        ([], [LONG_TEXT]),
    ):
        story = "<p>".join([f"<h1>{title[0]}</h1>" if title else "", *paragraphs])
        text = main_text(MENU_HTML + layout.format(story=story, beside=boilerplate))
        assert text.split("\n") == [*title, *paragraphs]


@pytest.mark.parametrize(
    "name", ["footer-content", "cookie-container", "comment-content"]
)
def test_long_boilerplate_does_not_replace_very_short_article(name):
    assert (
        main_text(f"<div><h1>Log</h1><p>Calm.</div><div class={name}><p>{LONG_TEXT}")
        == "Log\nCalm."
    )


@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        (
            f'<section id="related-work"><h2>Others</h2><p>{MEDIUM_TEXT}</section>',
            ["Others", MEDIUM_TEXT],
        ),
        (
            f'<h2 id="social-life">On shore</h2><p>{MEDIUM_TEXT}',
            ["On shore", MEDIUM_TEXT],
        ),
        (
            f'<section id="related-items"><h2><a href="/x">Storm</a></h2><p>{MEDIUM_TEXT}</section>',
            [],
        ),
        (f'<section class="related"><p>{LONG_TEXT}</section>', []),
    ],
)
def test_distinguishes_article_sections_from_similarly_named_boilerplate(part, blocks):
    text = main_text(f"<article><h1>Log</h1><p>{LONG_TEXT}{part}</article>")
    assert text.split("\n") == ["Log", LONG_TEXT, *blocks]


@pytest.mark.parametrize(
    "sentence",
    ["Смотритель маяка записал, что ночь тиха.", "Majakanvartija kirjoitti yöstä."],
)
def test_language_without_known_stop_words_uses_length_and_link_density(sentence):
    paragraph = " ".join([sentence] * 8)
    page = f'{MENU_HTML}<div><h2>7</h2><p>{paragraph}<p>{paragraph}</div><p><a href="/">{paragraph}</a>'
    assert main_text(page).split("\n") == ["7", paragraph, paragraph]


def reference_block_selection(labels):
    """Return a keep mask for the blocks, refining each initial label based on its neighbours."""

    def find_nearest_label(labels, index, step, skip_labels):
        while 0 <= (index := index + step) < len(labels):
            if labels[index] not in skip_labels:
                return labels[index]
        return "bad"

    def reclassify(labels, candidate_label, skip_labels, min_good):
        neighbour_pairs = (
            [find_nearest_label(labels, n, step, skip_labels) for step in (-1, 1)]
            for n in range(len(labels))
        )
        return [
            (
                "good"
                if label == candidate_label and neighbours.count("good") >= min_good
                else label
            )
            for label, neighbours in zip(labels, neighbour_pairs)
        ]

    labels = reclassify(
        labels, "likely", ("likely", "short"), 1 if "good" in labels else 0
    )
    return [label == "good" for label in reclassify(labels, "short", ("short",), 2)]


def test_random_pages_without_semantic_tags_match_two_pass_reference():
    rng = random.Random(0)
    keyword_spam = "cheap widgets gadgets " * 5 + "here"
    texts = {
        "good": LONG_TEXT,
        "likely": MEDIUM_TEXT,
        "short": "Yes.",
        "odd": keyword_spam,
        "bad": MEDIUM_TEXT,
    }
    for _ in range(1000):
        labels = ["likely", *rng.choices(list(texts), k=rng.randrange(12))]
        rng.shuffle(labels)
        blocks = [f"{texts[label]} {index}" for index, label in enumerate(labels)]
        page = "".join(
            f'<p><a href="/">{block}</a>' if label == "bad" else f"<p>{block}"
            for block, label in zip(blocks, labels)
        )
        assert main_text(page).split("\n") == list(
            compress(blocks, reference_block_selection(labels))
        )


def test_wrapper_with_sidebar_class_does_not_change_snapshot_page_text(snapshot):
    for page in (row["html"] or "" for row in read_snapshot_rows(snapshot, "pages")):
        wrapped = page.replace(
            "<article>", '<div class="content-sidebar-wrap"><article>'
        )
        assert main_text(
            wrapped.replace("</article>", "</article></div>")
        ) == main_text(page)


def test_handles_deep_nesting_and_invalid_character_references():
    page = (
        "<main>"
        + "<div><b>" * 20_000
        + "deep &#"
        + "9" * 5000
        + ";<![bad "
        + "</i>" * 20_000
    )
    assert main_text(page) == "deep �"


def test_handles_edge_case_rows(spark):
    schema = "page_id bigint, html string, text int"
    long_page = "<article>" + f"<p>{LONG_TEXT}" * 5000
    pages = [
        (1, None),
        (2, ""),
        (None, MENU_HTML),
        (4, long_page),
        *[(5, f"<p>{LONG_TEXT}", 7)] * 2,
    ]
    texts = ["", "", "", "\n".join([LONG_TEXT] * 5000), LONG_TEXT, LONG_TEXT]
    expected = [(*page[:2], text) for page, text in zip(pages, texts)]
    assert_rows(extract_main_text(frame(spark, schema, pages)), expected)
    assert_rows(extract_main_text(frame(spark, schema, [])), [])


def test_replaces_invalid_utf8_bytes(spark):
    pages_df = spark.sql("SELECT '<main>a' || CAST(X'FF' AS STRING) AS html")
    assert_rows(extract_main_text(pages_df).select("text"), [("a\ufffd",)])


def test_extracts_exact_article_text_from_snapshot_pages(spark, snapshot):
    def extract_article_text(page):
        article_html = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in read_snapshot_rows(snapshot, "pages")
    ]
    assert_rows(queries.page_texts(spark, snapshot), expected)
