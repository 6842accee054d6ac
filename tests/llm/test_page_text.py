import time

import pytest

from cartograph.llm import page_text as P

SCHEMA = "page_id long, url string, html string, text string"
LONG = "The council met on Monday to talk about the new bridge, which will cost far more than was planned last year."
PAGE = f"""<!DOCTYPE html><html><head><title>Bridge &lt;p&gt; news</title><style>p{{}}</style><script>if (a < b) x = "</p><article>";</script></head>
<body class="has-sidebar"><header><a href="/">The Daily Page</a></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for you and for our many partners.</div>
<article><header><h1>New bridge &amp;
 old   troubles</h1></header><p><b>{LONG}<br>&nbsp;Second line.<p>Short.</p><p title="a > b">See <a href="/c">the full plan</a>.</p><!-- <p>not shown</p> -->
<aside>Read more about bridges</aside><div class="ad">Buy a boat today and save a lot of money</div><pre>a  b</pre></article>
<section id="comments"><h2>3 comments</h2><p>{LONG}</p></section><form>Your name <input><button>Send</button></form>
<div>Some words on the side of the page that belong to no article at all</div><footer>&copy; 2024</footer>"""


def test_main_text_stays_and_all_else_goes():
    assert P.main_text(PAGE, P.train()).split("\n") == ["New bridge & old troubles", f"{LONG} Second line.", "Short.", "See the full plan.", "a b"]


def test_pages_without_an_article_element_are_judged_by_words_and_links():
    menu = "".join(f'<div><a href="/{i}">Topic {i}</a></div>' for i in range(6))
    html = f"<body>{menu}<div>{LONG}</div><div>{LONG} {LONG}</div><div>So it goes.</div><div>{LONG}</div>{menu}</body>"
    assert P.main_text(html, P.train()) == "\n".join([LONG, f"{LONG} {LONG}", "So it goes.", LONG])


MENU = "".join(f'<li><a href="/{i}">Topic {i}</a>' for i in range(6))


@pytest.mark.parametrize("wrapper", ['<div class="site has-sidebar">', '<form id="page">'])
@pytest.mark.parametrize("element", ["article", "div"])
def test_wrappers_named_like_side_matter_keep_their_text(wrapper, element):
    html = f"<body>{wrapper}<nav><ul>{MENU}</ul></nav><{element}><p>{LONG}</p><p>So it goes.</p><p>{LONG}</p></{element}><aside><article>{LONG}</article></aside><footer><a href=/>Home</a></footer>"
    found = P.main_text(html, P.train()).split("\n")
    assert found[:3] == [LONG, "So it goes.", LONG] and (element == "div" or len(found) == 3)


def test_a_small_teaser_does_not_hide_the_text_outside_it():
    html = f'<body><ul>{MENU}</ul><div class="story-teaser"><a href="/b">Read about the boats</a></div><h2>The new bridge</h2><div>{LONG}</div><div>So it goes.</div><div>{LONG} {LONG}</div><div>It will open in spring next year.</div><ul>{MENU}</ul>'
    assert P.main_text(html, P.train()).split("\n") == ["The new bridge", LONG, "So it goes.", f"{LONG} {LONG}", "It will open in spring next year."]


@pytest.mark.parametrize("begin", ["<body><article>", "<article>", "<body><noscript>Off</noscript><article>"])
def test_a_head_ends_without_its_end_tag(begin):
    html = f"<html><head><meta charset=utf-8><title>Bridge</title><noscript><img src=x></noscript><link rel=icon>{begin}<p>{LONG}"
    assert P.main_text(html, P.train()) == LONG
    assert P.main_text(f"<head><title>Bridge</title>{LONG} {LONG}", P.train()) == f"{LONG} {LONG}"


@pytest.mark.parametrize("html", [None, "", " ", "<", "<p", "<!--", "<script>x", "</div></p>", '<a title="', "<nav>Menu</nav>"])
def test_pages_without_text(html):
    assert P.main_text(html, P.train()) in ("", "<", "<p", '<a title="')


def test_every_row_is_returned(spark):
    long_page = "<article>" + f"<p>{LONG}</p>" * 5000 + "</article>"
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (3, "v", long_page, "")]
    found = P.extract_text(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()
    assert [(r.page_id, r.url, r.n_chars == len(r.text)) for r in found] == [(1, "u", True), (1, "u", True), (2, None, True), (3, "v", True)]
    assert found[2].text == "" and found[3].text.count("\n") == 4999
    assert P.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("part", ["<a ", "<", "<!-- ", "<? ", "<a '", "<div>", "<div></p>", "<p>x</b>", "<!x>", "</", "<a \"'>"])
def test_broken_pages_take_time_in_proportion_to_their_size(part):
    """Made-up pages of one broken piece, over and over: 2 MB in seconds."""
    start = time.process_time()
    P.Blocks("<p>begin</p>" + part * (2_000_000 // len(part)))
    assert time.process_time() - start < 30


def test_words_and_links_of_a_block_and_its_neighbours_decide():
    menu = "".join(f'<div><a href="/{i}">Topic {i}</a></div>' for i in range(6))
    blocks = P.Blocks(f"<body>{menu}<div>{LONG}</div><div>So it goes.</div><div>{LONG}</div>{menu}").blocks
    tree, features = P.train(), P.block_features(blocks)
    assert [b[0] for b, main in zip(blocks, tree.predict(features), strict=True) if main] == [LONG, "So it goes.", LONG]
    for columns in ([0, 1], [2, 3, 4, 5]):
        without = features.copy()
        without[:, columns] = 0
        assert (tree.predict(without) != tree.predict(features)).any()
