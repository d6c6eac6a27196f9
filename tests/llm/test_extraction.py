import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.extraction import extract_main_text, extract_page_text
from tallymill.llm.markup import CLOSE, TEXT, Page, kind
from tallymill.llm.templates import find_class_layouts, infer_templates
from tallymill.sources.tables import read_table
from tests.llm.support import collect_sorted, generate_text
from tests.support import assert_rows_equal, data_dir, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def generate_non_semantic_page(seed):
    """Return the HTML and expected main text of a synthetic page with no semantic markup."""
    n_words = 3 if seed == 4 else 60
    blocks = [
        generate_text(seed, 4),
        *[generate_text(100 * seed + i, n_words) for i in range(1 + seed % 3)],
    ]
    comments = [generate_text(9 * seed + i, 45, "bb") for i in range(2 + seed % 4)]
    comments_html = "".join(
        f"<div class=k><p>{comment}</p></div>" for comment in comments
    )
    source = f"""<html><body><div class=a>Welcome to our site. {generate_text(0, 150, 'bb')}</div>
        <div class=b>{generate_text(seed, 12, 'bb')}</div>
        <div class="post-{seed}"><h2>{blocks[0]}</h2>{''.join(f'<p>{block}' for block in blocks[1:])}
        <div class=d>Tell a friend</div></div><div class=e>{comments_html}</div></body></html>"""
    return source, "\n\n".join(blocks)


def test_inferred_template_extracts_article_without_semantic_markup(spark, any_scale):
    samples = [generate_non_semantic_page(seed) for seed in range(1, 13)]
    pages_df = make_df(
        spark,
        [
            (i, f"https://Site.test:{i}/p", source)
            for i, (source, _) in enumerate(samples)
        ],
        PAGES_SCHEMA,
    )
    templates_df = infer_templates(pages_df)
    (template,) = templates_df.collect()
    assert [token_class.depth for token_class in template.classes] == [0, 1, 1] and len(
        template.fixed_text
    ) == 2
    assert [
        row["text"]
        for row in collect_sorted(extract_main_text(pages_df, templates_df), "page_id")
    ] == [text for _, text in samples]
    assert all(extract_page_text(Page(source)) != text for source, text in samples)


LAYOUTS = [
    "<div>{menu}</div><div>{advert}</div><div>{article}</div><div>{comments}</div><div>Imprint</div>",
    "<table><tr><td>Our site<tr><td>{menu}<td>{article}<td>{advert}<tr><td>{comments}</table>",
    "{notice}<div class=c1><div class=c2>{menu}</div><div class=c3>{article}</div><div class=c4>{advert}</div></div>",
    "{notice}<div>{menu}</div><div><div>{article}<ul>{links}</ul></div><div>{advert}</div></div>",
    "<form><div class='page menu-open'><nav>{menu}</nav><main>{article}<p class=ad>{advert}</main></div></form>",
]


@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_extracts_article_when_containers_differ_only_by_position(spark, heading):
    pages, expected = [], []
    for seed in range(12 * len(LAYOUTS)):
        blocks = [
            generate_text(seed, 4),
            *[generate_text(1000 * i + seed, 50) for i in range(1, 3 + seed % 3)],
        ]
        source = LAYOUTS[seed % len(LAYOUTS)].format(
            article=f"<{heading}>{blocks[0]}</{heading}>"
            + "".join(f"<p>{block}</p>" for block in blocks[1:]),
            menu="<a href=/>Home</a> | <a href=/n>News</a>",
            links="".join(
                f"<li><a href=/x>{generate_text(seed + i, 3, 'bb')}</a>"
                for i in range(3)
            ),
            advert=generate_text(seed, 10, "bb"),
            notice="<div>We use cookies</div>" * (seed % 2),
            comments="".join(
                f"<div><h4>Sam</h4>{generate_text(9 * seed + i, 40, 'bb')}</div>"
                for i in range(seed % 4)
            ),
        )
        pages.append((seed, f"//site{seed % len(LAYOUTS)}.test", f"<body>{source}"))
        expected.append((seed, "\n\n".join(blocks)))
    assert_rows_equal(
        extract_main_text(make_df(spark, pages, PAGES_SCHEMA)).select(
            "page_id", "text"
        ),
        expected,
    )


STORY_TEMPLATES = [
    "<div class=story><h1>{}</h1>{}</div><div class=other>{}</div>",
    "<div class=story><div class=top><h1>{}</h1></div><div class=text>{}</div></div><div class=other>{}</div>",
    "<h1>{}</h1>{}<footer>{}</footer>",
]


def test_extracts_full_article_split_across_sibling_containers(spark):
    pages, expected = [], []
    for seed in range(8 * len(STORY_TEMPLATES)):
        headline, body, conclusion, boilerplate = (
            generate_text(10 * seed + i, n) for i, n in enumerate([4, 150, 50, 8])
        )
        sections_html = f"""<div class=body><p>{body}</div><div class=ad>{boilerplate}</div><div class=conclusion>{conclusion}</div>
            <ul><li><a href=/x>{boilerplate}</a></ul>"""
        layout = STORY_TEMPLATES[seed % len(STORY_TEMPLATES)]
        text = f"{headline}\n\n{body}\n\n{conclusion}"
        assert (
            extract_page_text(Page(layout.format(headline, sections_html, boilerplate)))
            == text
        )
        source = layout.format(
            headline, f"{sections_html}<div class=d>Tell a friend</div>", boilerplate
        )
        pages.append(
            (seed, f"//site{seed % len(STORY_TEMPLATES)}.test", f"<body>{source}")
        )
        expected.append((seed, text))
    assert_rows_equal(
        extract_main_text(make_df(spark, pages, PAGES_SCHEMA)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_classes_must_be_ordered_and_nested():
    def get_valid_classes(source, **class_by_tag):
        page = Page(source)
        class_by_token = {
            page.tokens[i]: class_by_tag[e.tag]
            for e in page.elements
            for i in (e.first, e.last)
        }
        return sorted(find_class_layouts(page.tokens, class_by_token))

    assert get_valid_classes("<h2></h2><p></p><h2></h2><p></p>", html=0, h2=1, p=1) == [
        0,
        1,
    ]
    assert get_valid_classes("<h2></h2><p></p><p></p><h2></h2>", html=0, h2=1, p=1) == [
        0
    ]
    assert get_valid_classes(
        "<h2></h2><div></div><p></p>", html=0, div=0, h2=1, p=1
    ) == [0]
    assert get_valid_classes("<p></p><div></div><p></p>", html=0, div=0, p=1) == [0]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>a &amp;lt; <b>b</b>c<br>d&#33;\n e<p>1 < 2 &copy",
            "a &lt; bc d! e\n\n1 < 2 ©",
        ),
        (
            '<title>t</title><SCRIPT>"</p>x"</SCRIPT><!-- <p>y --><p title="a>b">z<style>',
            "z",
        ),
        ("<nav>x</nav><footer>y</footer><div class='top-ad'>z</div><p hidden>w", ""),
        (
            "<header>x</header><article><header><h1>h</h1></header><div>a b c</div><div id=comments>y",
            "h\n\na b c",
        ),
        (
            "<form><h1>h</h1><p>a<button>x</button> b</p></form><form><p>y</form>",
            "h\n\na b",
        ),
        (
            "<div><h1>h</h1><div class=x>lead</div><div class=y><p>a long body</div></div>",
            "h\n\nlead\n\na long body",
        ),
        ("<ul><li>a<li>b</ul></div></html><table><tr><td>c<td>d", "a\n\nb\n\nc\n\nd"),
        ("\N{BYTE ORDER MARK}only text", "only text"),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};",
            "A \N{REPLACEMENT CHARACTER}",
            id="long references",
        ),
    ],
)
def test_extracts_page_text_without_template(source, expected):
    assert extract_page_text(Page(source)) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            '< > / " = x &a <p> </p> <div> </div> <form> <h1> </html> <html> <svg> <!--'.split()
        )
    )
)
def test_arbitrary_markup_produces_balanced_tokens(fragments):
    page = Page("".join(fragments))
    assert (
        sum(
            -1 if kind(token) == CLOSE else kind(token) != TEXT for token in page.tokens
        )
        == 0
    )
    assert isinstance(extract_page_text(page), str)


def test_extract_main_text_handles_edge_cases(spark):
    long_text = generate_text(1, 300_000)
    article = (
        "<div>Welcome</div><article><h1>Title</h1><p>The same story.</p></article>"
    )
    rows = [
        (0, None, "<p>a"),
        (1, "no host", f"<p>{long_text}"),
        (2, "http://a.test", None),
        (3, "http://a.test", ""),
    ]
    pages_df = make_df(
        spark, rows + [(4, "http://copies.test/", article)] * 6, PAGES_SCHEMA
    )
    pages_df = pages_df.withColumns({"TEXT": F.lit(0), "host": F.lit("mine")})
    expected = [(0, "a"), (1, long_text), (2, ""), (3, "")] + [
        (4, "Title\n\nThe same story.")
    ] * 6
    assert_rows_equal(
        extract_main_text(pages_df).where("host = 'mine'").select("page_id", "text"),
        expected,
    )
    assert_rows_equal(extract_main_text(pages_df.limit(0)), [])


def test_extracts_article_blocks_from_sample_pages(spark):
    expected = []
    for row in collect_sorted(
        read_table(spark, data_dir("sf0.01"), "pages"), "page_id"
    ):
        parts = re.split(
            "<[^>]*>", row["html"].partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            filter(None, [" ".join(html.unescape(part).split()) for part in parts])
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows_equal(
        queries.page_texts(spark, data_dir("sf0.01")).drop("has_template"), expected
    )
