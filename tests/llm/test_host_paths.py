import re
import time
from html import unescape

import pytest

from pulcro.llm.host_paths import extract_main_text, vote_host_paths
from pulcro.llm.page_outline import parse_outline
from pulcro.llm.queries import page_texts
from pulcro.settings import BROADCAST_BYTES, ROWS_PER_SALT
from tests.helpers import assert_rows, load
from tests.llm.samples import make_df, with_conflicting_columns

PAGES_SCHEMA = "n int, url string, html string"
LONG_TEXT = "A sentence of the story. " * 10
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href=/news/>News</a><li><a href="/x">More</a></ul>'

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just  text &amp; 1 < 2": "just text & 1 < 2",
    "<title>T</title><script>a='<p>x</p>'</script><style>p{}</style><!-- <p>c</p> --><nav>menu</nav>": "",
    "<p>one<br>line<p>t<b>w</b>o&nbsp;\n&#x41;</b></i></div><p title='a > b'>three": "one line\ntwo A\nthree",
    (
        f"<header><h1>Site</h1>{MENU_HTML}</header><div class='cookie-notice'>We use cookies.</div><main><article>"
        "<header><h1>Title</h1><p>by someone</p></header><p>Short.</p><div class=adSlot>Buy!</div>"
        "<section><h2 id=comments-on-x>Part</h2><ul><li>a<li><a href=x>b</a></ul></section><p hidden>no</p>"
        "<table><tr><td>c<td>d<tr><td>e</table><form><label>Mail</label></form><footer>Tags</footer>"
        f"<section id=comments><article><p>{LONG_TEXT}</p></article></section></article><aside>{LONG_TEXT}</aside></main>"
    ): "Title\nShort.\nPart\na\nb\nc\nd\ne",
    (
        f"<form><div class='page sidebar-left'><article><h1>Wrapped</h1><p>Kept<button>Like</button></p></article>"
        f"<div class=sidebar>{LONG_TEXT}</div></div></form>"
    ): "Wrapped\nKept",
    (
        f"<div class=x>{MENU_HTML}</div><div class=y><h1>Bare</h1><div class=z><p>{LONG_TEXT}</p></div></div><div>Imprint</div>"
    ): f"Bare\n{LONG_TEXT.strip()}",
    f"<div class=sidebar-left><h1>Plain</h1>{LONG_TEXT}<br> <br>End<br>here</div>": f"Plain\n{LONG_TEXT.strip()}\nEnd here",
    "<div id=header><h1>Site</h1></div><table><tr><td><p>Cell</p></td></table>": "Cell",
    "<div>" * 20_000 + "deep": "deep",
    "<article>" + "<p>again</p>" * 50_000: "\n".join(["again"] * 50_000),
}


def render_page(post_id, article, comments):
    return (
        f'<div class="w"><div class="c1 post-{post_id} tag-t{"x" * post_id}"><p>{article}</p></div>'
        f'<div class="c2"><p>{comments}</p></div></div>'
    )


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )
        return page["page_id"], page["url"], text, len(text)

    assert_rows(
        page_texts(spark, data_dir).drop("by_consensus"),
        map(build_expected_row, load(data_dir, "pages")),
    )


def test_extracts_main_text_from_various_layouts(spark):
    pages = with_conflicting_columns(
        make_df(
            spark,
            [(n, None, html) for n, html in enumerate(EXPECTED_TEXT_BY_HTML)],
            PAGES_SCHEMA,
        ),
        "text",
        "winners",
    )
    assert_rows(
        extract_main_text(pages).select("n", "text"),
        enumerate(EXPECTED_TEXT_BY_HTML.values()),
    )


def test_host_consensus_overrides_per_page_heuristic(spark, configure):
    configure(BROADCAST_BYTES.key, 0)
    configure(ROWS_PER_SALT.key, 10)
    misleading_html = render_page(99, "Brief.", LONG_TEXT)
    rows = [
        (n, f"http://Big.test/{n}", render_page(n, LONG_TEXT, "Nice."))
        for n in range(40)
    ]
    rows += [
        (n, f"http://big.test/{n}", f"<div class=video>{LONG_TEXT}</div>")
        for n in range(40, 50)
    ]
    rows += [(50, "http://big.test/odd", misleading_html)] * 2 + [
        (51, "http://big.test/own", "<div class=own>Own.</div>")
    ]
    pages = make_df(
        spark, [*rows, (52, "http://other.test/", misleading_html)], PAGES_SCHEMA
    )

    paths = vote_host_paths(pages)
    assert_rows(
        paths.select("host", "paths.path"),
        [("big.test", ["div.w > div.c1.post-#", "div.video"])],
    )
    assert_rows(
        extract_main_text(pages, paths)
        .where("n >= 49")
        .select("n", "text", "by_consensus"),
        [
            (49, LONG_TEXT.strip(), True),
            *[(50, "Brief.", True)] * 2,
            (51, "Own.", False),
            (52, LONG_TEXT.strip(), False),
        ],
    )


@pytest.mark.parametrize(
    "scrap",
    [
        "<a ",
        "<!--",
        "<",
        '<a b="',
        "<b><p>x</b>",
        "</x>",
        "<script></script ",
        "<li><i>",
    ],
)
def test_malformed_html_parses_in_linear_time(scrap):
    start_time = time.process_time()
    parse_outline(scrap * 50_000)
    assert time.process_time() - start_time < 10


def test_empty_input(spark):
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).collect() == []
