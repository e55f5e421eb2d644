"""Tests for main-text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe
from ebbwatch.llm.html_extraction import DEFAULT_BLOCK_RULES, extract_main_text
from tests.llm import corpus

LONG_PARAGRAPH = " ".join(
    ["The tide of the bay turns at noon, and it is then that the boats come in."] * 3
)
MEDIUM_PARAGRAPH = (
    "The harbour master says that it was the best catch of the year so far, by a mile."
)
NAV_MENU_HTML = (
    "<div><a href='/'>Home</a> | <a href='/n'>News</a> | <a href='/s'>Sport</a></div>"
)
KEYWORDS = "boats fishing harbour tide nets cheap deals discount offers buy sell rent hire charter"

main_text = DEFAULT_BLOCK_RULES.main_text


def test_extracts_article_without_semantic_markup():
    page = f"""<body><div>Bay Times</div>{NAV_MENU_HTML}
        <div><h1>Boats</h1><p>{LONG_PARAGRAPH}</p><p>Really.</p><p>{LONG_PARAGRAPH}</p>
        <p>{MEDIUM_PARAGRAPH}</p><p>The end.</p></div>
        <div><div>Weather</div><div>{KEYWORDS}</div></div>{NAV_MENU_HTML}<div>{MEDIUM_PARAGRAPH}</div>{NAV_MENU_HTML}
        <div>&copy; Bay Times, and all of the rights in it are kept by the owner of the
        site</div>"""
    assert main_text(page).split("\n") == [
        "Boats",
        LONG_PARAGRAPH,
        "Really.",
        LONG_PARAGRAPH,
        MEDIUM_PARAGRAPH,
        "The end.",
    ]


def test_short_block_is_classified_by_adjacent_blocks():
    assert "Short" in main_text(
        f"<p>{LONG_PARAGRAPH}</p><div>Short</div><p>{LONG_PARAGRAPH}</p>"
    )
    assert "Short" not in main_text(
        f"<p>{LONG_PARAGRAPH}</p>{NAV_MENU_HTML}<div>Short</div>{NAV_MENU_HTML}"
    )


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><article>{}</article></aside>",
        "<footer>{}</footer>",
        "<header><p>{}</p></header>",
        "<form><p>{}</p><input></form>",
        "<div class='ad top'>{}</div>",
        "<div id='cookieNotice'>{}</div>",
        "<div role='complementary'>{}</div>",
        "<section id='comments'><article><p>{}</p></article></section>",
        "<div><h3>3 Comments</h3><div><p>{}</p></div></div>",
        "<script>var text = '</p>{}';</script>",
        "<style>/* {} */</style>",
        "<!-- <p>{}</p> -->",
        "<p style='display: none'>{}</p>",
    ],
)
@pytest.mark.parametrize("holder", ["article", "div"])
def test_removes_prose_boilerplate_inside_and_outside_article(furniture, holder):
    boilerplate = furniture.format(f"Unwanted. {LONG_PARAGRAPH}")
    page = f"<{holder}><p>{LONG_PARAGRAPH}</p>{boilerplate}<p>Last.</p></{holder}>{boilerplate}"
    assert main_text(page) == f"{LONG_PARAGRAPH}\nLast."


def test_semantic_article_keeps_non_prose_paragraphs_and_drops_link_lists():
    page = f"""<form class='has-sidebar'><main><header><h1>Title</h1><p>By someone</p></header>
        <p>{KEYWORDS}<p>Ok<p>Ok</p>{NAV_MENU_HTML}<ul><li>one<li>two</ul></main></form><p>Outside</p>"""
    assert main_text(page).split("\n") == ["Title", KEYWORDS, "Ok", "Ok", "one", "two"]


@pytest.mark.parametrize(
    "stray",
    [
        "<div>We use cookies to give you the best of the site, and you can turn them off.</div>",
        "<div>&copy; Bay Times</div>",
        f"<div><div>Offer</div><div>{KEYWORDS}</div></div>",
    ],
)
@pytest.mark.parametrize("holder", ["article", "main"])
def test_semantic_article_keeps_prose_and_drops_unmarked_notices_and_ads(stray, holder):
    parts = [
        "<h1>Boats</h1>",
        "<p>Ok</p>",
        f"<div>{MEDIUM_PARAGRAPH}</div>",
        f"<p>{LONG_PARAGRAPH}</p>",
    ]
    page = f"<{holder}>{stray}{stray.join(parts)}{stray}</{holder}>"
    assert main_text(page).split("\n") == [
        "Boats",
        "Ok",
        MEDIUM_PARAGRAPH,
        LONG_PARAGRAPH,
    ]


def test_semantic_article_keeps_tables_and_text_without_stop_words():
    table = (
        f"<main><p>{LONG_PARAGRAPH}</p><table><tr><td>{KEYWORDS}<td>12</table></main>"
    )
    assert main_text(table).split("\n") == [LONG_PARAGRAPH, KEYWORDS, "12"]
    body = f"<main><h1>Boats</h1>{f'<div>{KEYWORDS}</div>' * 2}<div>&copy; Bay Times</div></main>"
    assert main_text(body).split("\n") == ["Boats", KEYWORDS, KEYWORDS]
    non_english_text = " ".join(["Veneet palaavat satamaan keskipäivällä."] * 8)
    assert (
        main_text(f"<main><p>{LONG_PARAGRAPH}</p><div>{non_english_text}</div></main>")
        == f"{LONG_PARAGRAPH}\n{non_english_text}"
    )


@pytest.mark.parametrize(
    "comment",
    [
        "<div class='x7'><div>Sam, 3 May 2021</div><p>{}</p></div>",
        "<div><p>{}</p><a href='#r'>Reply</a></div>",
        "<li><b>Kim</b> wrote:<p>{}</p></li>",
        "<article><p>2021-05-03</p><p>{}</p></article>",
    ],
)
@pytest.mark.parametrize("holder", ["main", "div"])
def test_removes_unmarked_comments_unless_they_are_the_main_content(comment, holder):
    thread = f"<div>{comment.format(f'Opinion. {LONG_PARAGRAPH}') * 3}</div>"
    assert (
        main_text(f"<{holder}><h1>Boats</h1><p>{LONG_PARAGRAPH}</p>{thread}")
        == f"Boats\n{LONG_PARAGRAPH}"
    )
    assert main_text(f"<{holder}>{thread}").count("Opinion.") == 3


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{aside}</div>{menu}<div><div>{article}</div><div>{aside}</div></div>",
        "<table><tr><td>{menu}<td>{article}<td>{aside}</table><center>{aside}</center>",
    ],
)
def test_removes_prose_outside_headline_column(layout):
    lines = ["Boats", "Ahoy", LONG_PARAGRAPH, LONG_PARAGRAPH, LONG_PARAGRAPH, KEYWORDS]
    article = "<h1>Boats</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    page = layout.format(
        menu=NAV_MENU_HTML, article=article, aside=f"<p>About us. {LONG_PARAGRAPH}</p>"
    )
    assert main_text(page).split("\n") == lines


@pytest.mark.parametrize(
    "part", ["<section>{}</section>", "<div class='part'>{}</div>"]
)
def test_extracts_all_sections_of_multipart_article(part):
    intro_section = part.format(f"<h1>Boats</h1>{f'<p>{LONG_PARAGRAPH}</p>' * 4}")
    dated_section = part.format(f"<h2>3 May 2021</h2><p>{LONG_PARAGRAPH}</p>")
    lines = main_text(
        f"{NAV_MENU_HTML}<div>{intro_section}{dated_section}{dated_section}</div>"
    ).split("\n")
    assert lines == [
        "Boats",
        *[LONG_PARAGRAPH] * 4,
        *["3 May 2021", LONG_PARAGRAPH] * 2,
    ]


@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_article_with_leading_links_is_not_classified_as_comment(heading):
    article = f"<div>{NAV_MENU_HTML}<{heading}>Boats</{heading}><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p></div>"
    page = (
        f"<p>{MEDIUM_PARAGRAPH}</p>{article}<div>{NAV_MENU_HTML}{NAV_MENU_HTML}</div>"
    )
    assert main_text(page).split("\n") == ["Boats", LONG_PARAGRAPH, LONG_PARAGRAPH]


def test_handles_html_entities_inline_tags_and_whitespace():
    page = "<article><p> a&amp;lt;b &#233;&#x20AC;\n\t<b>bo<i>ld</b></i><br>next<br><br>block<a hr"
    assert main_text(page) == "a&lt;b é€ bold next\nblock"


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <![x <!-- <main> <h1> <li> & x <".split()
        )
    )
)
@settings(deadline=None, database=None)
def test_tolerates_malformed_html(fragments):
    assert "\n\n" not in main_text("".join(fragments))


def test_extract_main_text_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + f"<p>{LONG_PARAGRAPH}😀</p>" * 5000
    pages = [
        (1, None),
        (2, ""),
        (3, NAV_MENU_HTML),
        (4, nested_html),
        (4, nested_html),
        (None, LONG_PARAGRAPH),
    ]
    pages_df = corpus.with_clashing_columns(
        create_small_dataframe(spark, pages, "page_id long, html string")
    )
    rows = extract_main_text(pages_df.withColumn("text", F.lit(1))).collect()
    long_text = "\n".join([f"{LONG_PARAGRAPH}😀"] * 5000)
    assert [row.text for row in rows] == [
        "",
        "",
        "",
        long_text,
        long_text,
        LONG_PARAGRAPH,
    ]
    assert all(
        row.n_chars == len(row.text) for row in rows
    ) and corpus.preserves_colliding_columns(rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []
