import html
import re

import pytest

from cairn.llm import jobs, webtext


def texts(spark, rows, **args):
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = webtext.main_text(docs, **args).collect()
    assert len(found) == len(rows)
    return {r["page_id"]: r["text"] for r in found}


def test_whole_table_equals_plain_article_text(spark, data_root):
    """The stored pages keep their text in one article element of paragraphs, so expressions can cut it out."""
    folder = f"{data_root}/sf0.01"

    def plain(page):
        inner = re.sub("<br>|</?b>", " ", re.search(r"<article>(.*?)(</article>|$)", page, re.S)[1])
        return "\n\n".join(t for t in (" ".join(html.unescape(x).split()) for x in re.split(r"<[^>]+>", inner)) if t)

    pages = spark.read.parquet(f"{folder}/pages.parquet").toPandas().set_index("page_id")["html"]
    found = jobs.page_texts(spark, folder).toPandas()
    assert len(found) == len(pages)
    for page_id, text, n in found[["page_id", "text", "n_chars"]].itertuples(index=False):
        assert text == plain(pages[page_id]) and n == len(text)


def test_recurring_containers_go_and_shared_paragraphs_stay(spark):
    # made-up site without article elements; its side box bears no telling name
    def page(i):
        return (f"<body><div class=top7><div>Acme <b>News</b></div><ul><li>Home<li>Sport</ul></div><div class=x1><h1>Story {i}</h1>"
                f"<p>Shared motto.</p><p>Own text number {i} is here.</p></div><div class=q>Read our other news</div>")

    many = [(i, f"http://a.example/{i}", page(i)) for i in range(12)]
    few = [(100 + i, f"http://b.example/{i}", page(i)) for i in range(3)]
    found = texts(spark, many + few)
    assert found[5] == "Story 5\n\nShared motto.\n\nOwn text number 5 is here."
    assert found[101].startswith("Acme News\n\nHome\n\nSport\n\nStory 1") and found[101].endswith("other news")


def test_copies_of_an_article_are_no_template(spark):
    page = "<div id=c><p>The very same article, copied many times.</p><div>With a box.</div></div>"
    found = texts(spark, [(i, f"http://a.example/{i}", page) for i in range(30)])
    assert set(found.values()) == {"The very same article, copied many times.\n\nWith a box."}


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>one<p>two &lt;b&gt;&nbsp;x", "one\n\ntwo <b> x"),
    ("<p>cut off <!-- never", "cut off"), ("<p>cut off<a hre", "cut off"), ("<p>1 < 2", "1 < 2"),
    ("<script>var a='</p>text'</script><p>a<style>p{}</style>", "a"),
    ("<header>Site</header><article><header><h1>Title</h1></header><p>a<br>b</p><aside>more</aside><footer>tags</footer></article>",
     "Title\n\na b"),
    ("<main><p>a</p><section id='comments'><article class='comment'>nice</article></section></main><p>b", "a"),
    ("<form id=f><div class='cookie-notice'>We use cookies</div><article><p>a</p><form>Search</form></article></form>", "a"),
    ("<body><p>a</p><div class='ad'>buy</div><div role=navigation>x</div><p hidden>h</p><p>b</p>", "a\n\nb"),
    ("<article><ul><li>x<ul><li>y</ul><li>z</ul><table><tr><td>1<td>2<tr><td>3</table></article></div></p>", "x\n\ny\n\nz\n\n1 2\n\n3"),
    ("<div>" * 3000 + "deep", "deep")])
def test_odd_pages(page, text):
    assert "\n\n".join(t for t, _, main in webtext.text_blocks(page) if main) == text


def test_repeated_rows_clashing_names_and_no_rows(spark):
    rows = [(1, None, "<p>a", 7, "x")] * 2 + [(None, "http://[bad", "<p>b", 8, None), (3, "http://a.example", None, 9, "y")]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, key int, text string")
    assert sorted(r["text"] for r in webtext.main_text(docs).collect()) == ["", "a", "a", "b"]
    assert webtext.main_text(docs.limit(0)).collect() == []
