from folio.llm import page_text
from folio.llm.page_text import Slot, align, article_slots, blocks, expression, fold

SCHEMA = "page_id long, url string, html string"


def texts(df):
    return {r.page_id: r.text for r in df.collect()}


def test_blocks_of_broken_html():
    page = ("<html><title>No & no</title><script>var t='</p><p>no';</script><body><!-- <p>no</p> -->"
            "<DIV CLASS='x'>One&nbsp;<b>bo</b>ld <p>two<br>three<p>fo&uuml;r &lt;5&gt;\n\t six<ul><li>a<li>b</ul>end</i></div>tail<p")
    assert [b.text for b in blocks(page)] == ["One bold", "two three", "foür <5> six", "a", "b", "end", "tail"]
    assert [b.slot for b in blocks(page)][3:5] == ["html/body/div/ul/li"] * 2
    assert blocks("") == [] and [b.text for b in blocks("no tags")] == ["no tags"]


def test_fold_writes_nested_groups_once():
    stream = list("xabbcabcabbbcy")
    names, at, repeated = fold(stream)
    assert "".join(names) == "xabcy"
    assert [names[i] for i in at] == stream
    assert repeated == [False, True, True, True, False]
    assert fold([]) == ([], [], [])


def test_align_makes_optional_and_repeated_groups():
    def wrapper(stream, pages=1):
        return [Slot(s, False, pages, "1") for s in stream]

    assert expression(align(wrapper("nhpf"), wrapper("nhipf"))) == "(n) (h) (i)? (p) (f)"
    assert expression(align(wrapper("nhdpf"), wrapper("nhdpdpf"))) == "(n) (h) (d)+ (p)+ (f)"
    assert expression(align(align(wrapper("hp"), wrapper("hq")), wrapper("h"))) == "(h) (p)? (q)?"


def test_article_slots():
    def chosen(*slots, text=""):
        return [s for s, ok in zip(slots, article_slots([Slot(s, False, 9, text) for s in slots])) if ok]

    assert chosen("body/nav/ul/li", "body/article/h1", "body/article/p", "body/article/div.comments/p", "body/div/p") == [
        "body/article/h1", "body/article/p"]
    assert chosen("body/header/p", "body/article/header/h1", "body/article/div.ad") == ["body/article/header/h1"]
    assert chosen("body/div/p", "body/div.sidebar/p", "body/form/p") == ["body/div/p"]
    assert chosen("body/div/p", "body/footer", text="7") == ["body/div/p"]


def test_host_without_article_elements_loses_what_never_changes(spark):
    page = ("<body><div><p>Welcome to our site</p></div><ul class=menu><li>Home</ul>{image}<h1>{0}</h1>"
            "<table><tr><td>{0} is told<td>here</table><div class='reader comments'>Nice {0}</div><div>All rights</div></body>")
    rows = [(i, f"https://Site.example/{i}?a=//b", page.format(f"Story {i}", image="<h2>Picture</h2>" * (i % 2)))
            for i in range(6)]
    found = texts(page_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)))
    assert found == {i: f"Story {i} Story {i} is told here" for i in range(6)}


def test_many_templates_of_one_host_are_aligned_in_parts(spark, monkeypatch):
    monkeypatch.setattr(page_text, "WRAPPERS_AT_A_TIME", 2)
    rows = [(i, "http://h/" + "x" * i, "<nav>menu</nav><main>" + "".join(f"<h{k}>{i} {k}</h{k}>" for k in range(1, 7) if i >> k & 1)
             + f"<p>end {i}</main>") for i in range(64)]
    pages = spark.createDataFrame(rows, SCHEMA)
    assert page_text.infer_wrappers(pages).count() == 1
    assert texts(page_text.extract_main_text(pages)) == {
        i: " ".join([*(f"{i} {k}" for k in range(1, 7) if i >> k & 1), f"end {i}"]) for i in range(64)}


def test_odd_pages(spark):
    rows = [(1, None, "<article>no url</article>"), (2, "http://h", None), (3, "http://h", ""), (4, "nonsense", "<p></p>"),
            (None, "http://h", "<article>" + "<p>long text" * 20_000), (5, "http://g", "<article>twice"),
            (5, "http://g", "<article>twice"), (6, "http://f", "<nav>menu</nav>")]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS host", "'x' AS text", "'x' AS wrapper", "'x' AS row")
    out = page_text.extract_main_text(df)
    assert out.columns == ["page_id", "url", "host", "wrapper", "row", "text"] and out.count() == len(rows)
    assert texts(out) == {1: "no url", 2: "", 3: "", 4: "", None: " ".join(["long text"] * 20_000), 5: "twice", 6: ""}
    assert texts(page_text.extract_main_text(df.limit(0))) == {}
