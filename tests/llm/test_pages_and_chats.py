"""Article texts of small pages, and conversations read back from their examples."""

from pyspark.sql import functions as F

from caremarket.llm.chat import read_examples, reply_examples
from caremarket.llm.html_text import extract_main_text, main_text

LONG = "A sentence, with commas, that goes on for a while so that it reads like the text of an article. " * 3


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice"><p>{LONG}</div>
    <div id="content"><h1>Head &amp; tail</h1><p>{LONG}<p><b>Second<br>line</b> of   it<ul><li>one<li>two</ul>
    <script>var x = "</p>";</script><form><p>Mail</p></form></div>
    <aside><p>{LONG}</aside><div class="comments"><p>{LONG}</p></div><footer>&copy; us</footer></body>"""
    assert main_text(page) == "\n\n".join(["Head & tail", LONG.strip(), "Second line of it", "one", "two"])


def test_articles_and_whole_pages_marked_like_side_matter():
    story, ad = f"<h1>Title</h1><p>{LONG}<p>{LONG}", f'<div class="ad"><p>{LONG}</div>'
    pages = [f'<article class="post category-cookies">{story}</article>{ad}',
             f'<div class="content has-sidebar">{story}{ad}<div class="sidebar"><p>{LONG}</div></div><p><a href=x>us</a>',
             f'<form id="page" action="/">{story}{ad}<form><p>Mail</form></form>',
             f'<div class="has-nav"><article>{story}</article></div><div id="comments">' + f'<article class="comment"><p>{LONG}</article>' * 9,
             f'<div>{story}</div><div class="comments">' + f"<p>{LONG}" * 9 + f'</div><div class="cookie-notice"><p>{LONG * 9}</div>',
             f'<div>{story}</div><div class="ad"><p>{LONG * 9}</div>']
    for page in pages:
        assert main_text(f"<html><body>{page}</body></html>").startswith("\n\n".join(["Title", LONG.strip(), LONG.strip()])), page[:60]
        assert main_text(page).count(LONG.strip()) == 2, page[:60]


def test_article_parts_named_like_side_matter_stay():
    parts = ['<h2 id="social-impact">{}</h2>', '<section id="related-work"><p>{}</section>', '<p class="notice-period">{}</p>',
             '<div class="widget-content"><p>{}</div>', 'A line <span id="comment-1">{}</span> goes on']
    for part in parts:
        page = f'<body><div><h1>Title</h1><p>{LONG}<p>{LONG}{part.format("Kept words.")}<p>{LONG}</div><div class="site-footer">us</div>'
        assert main_text(page).count("Kept words.") == 1 and not main_text(page).endswith("us"), part


def test_siblings_of_the_best_container_stay():
    page = f"<body><h2>Title</h2><div><p>{LONG}<p>{LONG}</div><div><p>{LONG}</div><div><a href=x>{LONG}</a></div></body>"
    assert main_text(page) == "\n\n".join(["Title", *[LONG.strip()] * 3])


def test_odd_pages(spark):
    pages = [None, "", "<", "<p>", "plain & simple", "<article><p>Short.</article>", "<nav><a>only menus</a></nav>",
             "<div>" * 3000 + "deep", "<article>" + "<div><p>part</p>" * 1500, "<article>" + f"<p>{LONG}" * 500]
    rows = spark.createDataFrame([(p, "old") for p in pages], "html string, text string")
    found = [r.text for r in rows.withColumn("text", extract_main_text(F.col("html"))).collect()]
    assert found == ["", "", "<", "", "plain & simple", "Short.", "", "deep", "\n\n".join(["part"] * 1500), "\n\n".join([LONG.strip()] * 500)]


def test_conversations_come_back_from_their_examples(spark):
    # Made-up turns; some imitate the template's control strings.
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nno"), (1, 2, "assistant", r"<\|a <|"),
            (1, 3, "user", None), (1, 4, "assistant", "<"), (1, 5, "user", "bye"), (2, 0, "user", "alone"),
            (3, 0, "assistant", "😀 first"), (3, 0, "assistant", "😀 first"), (4, None, None, ""), (None, 0, "odd\nrole<|", "x")]
    examples = reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: r for r in read_examples(examples).collect()}
    for conv in {r[0] for r in rows}:
        own = [(role or "", t or "") for c, _, role, t in rows if c == conv]
        assert [tuple(t) for t in read[conv].turns] == own
        assert read[conv].replies == [t for role, t in own if role == "assistant"]
    first = examples.where("conv_id = 1").orderBy("example").collect()
    assert [e.loss_start is None for e in first] == [False, False, True]
    assert first[1].text.startswith(first[0].text) and first[0].text[first[0].loss_start:first[0].loss_end] == r"<\\|a <\|"
    assert reply_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
