"""Main text extraction on pages made up for the tests."""

import pytest

from ordermart.llm.html_extract import blocks, common_classes, extract_text, merged_nodes, node_importance, style_nodes, with_branch

SCHEMA = "page_id long, url string, html string, site string, text string"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>a<b>b</b>\n c<p>x<br>y", "ab c x y"),
        ("<ul><li>1<li>2</ul><table><tr><td>q<td>r</table>", "1 2 q r"),
        ("<p>&nbsp;&lt;p&gt; &#233;&copy", "<p> é©"),
        ("<script>var t='</p>';</script><p title='a>b'>ok</p><!-- <p>no</p> --><style>p{}</style>", "ok"),
        ("<head><title>T <b></title></head><nav><ul><li>menu</ul></nav><article><h1>H</h1><p>body</article><footer>f</footer>", "H body"),
        ("<div class='side-bar ad'>buy</div><div id=comments><p>first!</div><body class='with-sidebar'><div>text", "text"),
        ("cut off <p", "cut off"),
        ("</div></p>stray<div>ends", "stray ends"),
        ("<form><p>name</form>after", "after"),
        ("<p title=don't>Hello it's me</p>", "Hello it's me"),
        ("<p>if <math><mi>x</mi><mo>=</mo><mn>1</mn></math> then", "if x=1 then"),
        ("<div class='ad-free story'><article>one</article></div><div class='post comments-open'>two</div><div class=social-history>three</div>", "one two three"),
        ("<div class=comment-list><article>no</article></div><article class=comment>no</article><div id=cookieNotice>no</div><div class='col with-sidebar'>yes</div>", "yes"),
        ("<p a='1' b=\"2>3\" c = '>' d=>x</p><p e=\"open>y", "x y"),
    ],
)
def test_blocks(html, text):
    assert " ".join(t for _, t in blocks(html)) == text


def test_frame_of_a_site_is_learned(spark):
    page = "<div class=top>{}</div><div class=story><p>{}</div><div class=bottom>same words everywhere</div>"
    rows = [(i, "https://Made.example/x", page.format(f"slogan {i % 2}", f"news number {i}"), "clash", "old") for i in range(60)]
    rows += [(100, "https://small.example:80/", page.format("slogan 1", "news"), None, None), (101, None, None, None, None), (101, None, None, None, None)]
    pages = spark.createDataFrame(rows, SCHEMA)
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "html", "site", "text"]
    got = sorted((r.page_id, r.text) for r in found.collect())
    assert got == [(i, f"news number {i}") for i in range(60)] + [(100, "slogan 1 news same words everywhere"), (101, ""), (101, "")]
    nodes = style_nodes(pages)
    merged = merged_nodes(with_branch(nodes, common_classes(nodes)))
    importance = {r.branch: r.importance for r in node_importance(merged).where("host = 'made.example'").collect()}
    assert importance["/div.story"] == pytest.approx(1)
    assert importance["/div.bottom"] == pytest.approx(0)
    assert extract_text(pages.limit(0)).count() == 0


def test_repeated_box_inside_the_article_is_removed(spark):
    page = "<article><h1>title {0}</h1><div class=box>write to us</div><p>made-up story {0}</article>"
    pages = spark.createDataFrame([(i, "https://made.example/", page.format(i), None, None) for i in range(40)], SCHEMA)
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {i: f"title {i} made-up story {i}" for i in range(40)}


def test_small_site_is_judged_from_its_second_page(spark):
    page = "<div class=top>made-up slogan</div><div class=story>story {}</div>"
    rows = [(i, "https://two.example/", page.format(i), None, None) for i in range(2)]
    rows += [(i, "https://copies.example/", page.format("one"), None, None) for i in range(10, 13)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts == {0: "story 0", 1: "story 1"} | dict.fromkeys(range(10, 13), "made-up slogan story one")


def test_names_of_single_pages_do_not_split_the_site(spark):
    page = "<body class='page postid-{0}'><div id=post-{0} class='post-{0}'><div class=box>made-up slogan</div><div class=story>story {0}</div></div>"
    pages = spark.createDataFrame([(i, "https://blog.example/", page.format(i), None, None) for i in range(40)], SCHEMA)
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {i: f"story {i}" for i in range(40)}


@pytest.mark.parametrize("n_pages", [2, 5, 6, 50])
def test_headings_that_recur_in_articles_stay(spark, n_pages):
    recipe = "<h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>salt<li>{0} eggs</ul><section><h2>Method</h2><div class=steps>Boil {0} minutes.</div></section>"
    page = f"<div class=top>made-up slogan</div><{{1}}>{recipe}<div class=box><h3>Letters</h3><p>write to us</div></{{1}}>"
    rows = [(i, f"https://{tag}.example/", page.format(i, tag), None, None) for tag in ("article", "div") for i in range(n_pages)]
    texts = {(r.url, r.page_id): r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts == {(url, i): f"Dish {i} Ingredients salt {i} eggs Method Boil {i} minutes." for i, url, *_ in rows}


def test_very_long_page(spark):
    story = " ".join(f"word{i}" for i in range(300_000))
    page = "<nav>menu</nav><article>" + "".join(f"<p>{part}</p>" for part in story.split(" word150000 ")) + "</article>"
    (row,) = extract_text(spark.createDataFrame([(1, None, page, None, None)], SCHEMA)).collect()
    assert row.text == story.replace(" word150000 ", " ")
