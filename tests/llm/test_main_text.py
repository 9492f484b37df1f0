"""Main text of web pages. All pages are made up."""

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from tests.llm.rows import prose

from roastline.llm.main_text import extract_main_text, induce_wrappers, main_text
from roastline.llm.page_tree import Node, _build, aligned, from_outline, outline, parse

PAGES = "page_id bigint, url string, html string, host string, template int, text string"


def _pages(spark, pages):
    return spark.createDataFrame([(k, url, page, "x", 1, "y") for k, (url, page) in enumerate(pages)], PAGES)


def _plain_page(seed, extra=""):
    """Markup that doesn't say what is content: only other pages of the site show it."""
    return (f"<html><body><div class=a>Home of the lamp makers</div><div class=b><h2>Lamp {seed}</h2>"
            f"<p>{prose(seed, 40)}<p>{prose(seed + 100, 30)}</div>{extra}<div class=c>Call us &amp; order</div>")


def test_template_is_what_other_pages_repeat(spark):
    site = [("https://lamps.example/" + str(k), _plain_page(k, "<div>new today</div>" * (k % 3 == 0))) for k in range(9)]
    alone = [("https://alone.example/1", _plain_page(50))]
    copies = [(f"https://copies.example/{k}", _plain_page(60)) for k in range(5)]
    rows = extract_main_text(_pages(spark, site + alone + copies)).orderBy("page_id").collect()
    for row in rows[:9]:
        news = ["new today"] * (row.page_id % 3 == 0)
        assert row.text == "\n\n".join(
            [f"Lamp {row.page_id}", prose(row.page_id, 40), prose(row.page_id + 100, 30), *news])
        assert row.n_template == 2
    for row in rows[9:]:  # one page, however often it is there, can't show what is template
        assert row.text.startswith("Home of the lamp makers") and row.n_template == 0


def test_markup_tells_what_surrounds_an_article():
    page = ("<!DOCTYPE html><head><title>t</title></head><body><header>Top</header><nav><ul><li>a<li>b</ul></nav>"
            "<div class='ad box'>buy</div><script>var t='</p><p>no';</script><!-- <p>no</p> -->"
            "<article><header><h1>A &amp;amp; B</h1></header><p>one\n  <b>two<br>three<p>a<i>b</i> &eacute;</p>"
            "<p title='x > y'>4 < 5</p><div hidden>no</div><p style='overflow:hidden'>six</article>"
            "<section id=comments><p>me too</p></section><form><p>mail</p></form><footer>end")
    assert main_text(page)[0] == "A &amp; B\n\none two three\n\nab é\n\n4 < 5\n\nsix"


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after</p>"
    long = "<article>" + "<p>line</p>" * 50_000
    broken = "<p " * 20_000 + "<a href=\"" * 20_000
    pages = [(None, "<p>a"), ("not a url", "<p>b"), ("https://x.example/1", None), ("https://x.example/1", ""),
             ("https://x.example/2", "only text"), ("https://x.example/3", deep), ("https://x.example/4", long),
             ("https://x.example/5", "</p></div>< <3 &#0; &nosuch;"), ("https://x.example/6", broken)]
    rows = extract_main_text(_pages(spark, pages)).orderBy("page_id").collect()
    assert [r.text for r in rows[:6]] == ["a", "b", "", "", "only text", "deep\n\nafter"]
    assert rows[6].text == "\n\n".join(["line"] * 50_000)
    assert [r.url for r in rows] == [url for url, _ in pages]
    assert extract_main_text(_pages(spark, pages).where("false")).collect() == []
    assert induce_wrappers(_pages(spark, pages)).count() == 1


trees = st.recursive(st.sampled_from("ab").map(lambda label: (label, ())), lambda inner: st.tuples(
    st.sampled_from("ab"), st.lists(inner, max_size=3).map(tuple)), max_leaves=6)


def _node(tree):
    node = Node(tree[0], children=[_node(child) for child in tree[1]])
    node.build = _build(node)
    return node


def _most(a, b):
    """The most matching nodes, trying every way to pair children in order."""
    if a[0] != b[0]:
        return 0
    return 1 + max(sum(_most(x, y) for x, y in zip(left, right))
                   for n in range(min(len(a[1]), len(b[1])) + 1)
                   for left in combinations(a[1], n) for right in combinations(b[1], n))


def _size(tree):
    return 1 + sum(map(_size, tree[1]))


@settings(deadline=None, max_examples=200)
@given(trees, trees)
def test_alignment_finds_the_most_matching_nodes(a, b):
    assert aligned(_node(a), _node(b))[0] == _most(a, b)
    assert outline(from_outline(outline(_node(a)))) == outline(_node(a))


def test_neighbours_of_one_build_are_one_slot():
    tree, texts = parse("<ul><li>a<li>b<li>c</ul><div><h3>1</h3><p>x</div><div><h3>2</h3><p>y</div>")
    assert texts == ["a", "b", "c", "1", "x", "2", "y"]
    assert [leaf.blocks for leaf in tree.leaves()] == [[0, 1, 2], [3, 5], [4, 6]]
