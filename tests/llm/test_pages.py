import itertools
import random
import time

import pytest

from viewrec.llm.pages import best_region, extract_main_text, main_text

ARTICLE = "One two three four five.\n\nShort.\n\nitem one\n\nitem two\n\nLast words of the <text> & more"
# made-up pages in different styles
PAGES = {
    "named": "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav><article>{}"
             "</article><footer>&copy; us</footer></body></html>",
    "classes": "<body><div id='main-menu'><a href=x>menu</a></div><div class=content>{}<div class='cookie-notice'>We use "
               "cookies on this site for you</div><div id=comments><p>I liked this a lot, thank you very much</p></div>"
               "</div><div class=sidebar>other news of the day</div></body>",
    "inline": "<body><main>{}<span class='ad'>Buy now</span><form>name <input></form></main><aside>x</aside>",
}
BODY = ("<p>One two\n three <b>four</b> five.<p>Short.</p><ul><li>item one<li>item two</ul>"
        "<p>Last<br>words&nbsp;of <!-- no --><i>the</i> &lt;text&gt; &amp; more</p>")


@pytest.mark.parametrize("style", PAGES)
def test_article_without_its_surroundings(style):
    assert main_text(PAGES[style].format(BODY), {}) == ARTICLE


# made-up pages whose wrappers carry names of parts beside the article
WRAPPED = {
    "article": "<body><div class='content-sidebar-wrap'><article>{}</article><div class=sidebar><p>other news</div></div>",
    "main": "<body><div class=sidebar><main>{}</main></div><div class=related><article>Also read this</article></div>",
    "words": "<body><div class='layout has-sidebar'><nav>Home</nav><div class=content>{}</div>"
             "<div class=sidebar>" + "<p>a long note on other things" * 9 + "</div></div>",
    "form": "<body><form id=form1 action=x><div>{}</div><div class=footer>us</div></form>",
    "comments": "<body><div class='layout has-sidebar'><article>{}</article></div><div id=comments class=comments-area>"
                + "<article class=comment-body><p>I liked this a lot, thank you very much" * 9 + "</div>",
    "inner": "<body><article><div class='text with-share'>{}</div></article><div class=more-related><p>"
             + "more to read " * 99 + "</div>",
}


@pytest.mark.parametrize("style", WRAPPED)
def test_wrappers_named_like_other_parts_are_read(style):
    assert main_text(WRAPPED[style].format(BODY), {}) == ARTICLE


def test_header_in_an_article_holds_its_title():
    page = f"<body><header class=site-header>Us</header><article><header class=entry-header><h1>Title</h1></header>{BODY}"
    assert main_text(page, {}) == "Title\n\n" + ARTICLE


@pytest.mark.parametrize("page", [
    "<div class='main-menu'><ul><li><a href=x>Home</a><li><a href=y>About</a></ul></div>",
    "<form id=login1><label>Name</label><input><label>Password</label><input></form>",
    "<div class=cookie-notice>We use cookies on this site</div>"])
def test_parts_alone_are_no_article(page):
    assert main_text(page, {}) == ""


@pytest.mark.parametrize("icon", ["<svg class=i />", "<svg data-a='x>y' viewBox='0 0 1 1'/>", "<svg><path d='M0'/><title>i</title></svg>"])
@pytest.mark.parametrize("rest", ["", "<svg><text>no</text></svg>"])
def test_text_after_an_icon_stays(icon, rest):
    assert main_text(f"<article><p>One {icon}two</p><p>three</p>{rest}</article>", {}) == "One two\n\nthree"


@pytest.mark.parametrize("tag", ["svg-icon", "title-bar", "script-note"])
def test_text_after_a_custom_element_stays(tag):
    assert main_text(f"<article><p>One</p><{tag}>two</{tag}><p>three</p></article>", {}) == "One\n\ntwo\n\nthree"


@pytest.mark.parametrize("name", ["user-comments", "reader-comments", "comments-area", "comment-list"])
def test_long_comments_in_an_article_go(name):
    comments = "<p>I liked this a lot, thank you very much</p>" * 30
    assert main_text(f"<article>{BODY}<div class='{name}'>{comments}</div></article>", {}) == ARTICLE


def test_tags_that_never_close_take_linear_time():
    began = time.time()
    for part in ("<a ", "<script ", "<svg ", "<!x ", "<p class=x "):
        main_text(part * 100_000, {})
    assert time.time() - began < 30
    assert main_text("<article><p class=x <b>bold</b> text</article>", {}) == "bold text"


def test_best_region_beats_every_other():
    choose = random.Random(3)
    for _ in range(200):
        scores = [choose.uniform(-3, 2) for _ in range(choose.randint(1, 12))]
        a, b = best_region(scores)
        assert sum(scores[a:b + 1]) == pytest.approx(
            max(sum(scores[i:j]) for i, j in itertools.combinations(range(len(scores) + 1), 2)))


def test_odd_pages(spark):
    rows = [(1, "u", None, 1), (2, None, "", 2), (3, "v", "plain text &amp; no tags", 3), (3, "v", "<p>", 4),
            (None, "w", "<nav>only a menu</nav>", 5), (5, "x", "<p>" + "long text " * 200_000, 6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(((r["page_id"], r["url"], r["text"][:25]) for r in extract_main_text(pages).collect()), key=repr)
    assert got == sorted([(1, "u", ""), (2, None, ""), (3, "v", "plain text & no tags"), (3, "v", ""),
                          (None, "w", ""), (5, "x", "long text long text long ")], key=repr)
    assert extract_main_text(pages.where("false")).collect() == []
