"""Page text and quotation links on small made-up pages and messages."""

from kestrel.llm import html_text, quotations


def test_article_text(spark):
    notice = "<div><p>Our shop is closed on all <b>holidays</b>.</p></div>"
    page = lambda i: (
        f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Menu {i}</a></nav><div class='ad-box'>Buy {i}</div>{notice}"
        f"<p>Story&nbsp;{i} is\n  &lt;new&gt;<br>today<p>Second <i>part</i> {i}</p><div id=comments><p>First!</p></div><footer>End {i}</footer>"
    )
    rows = [(i, "http://Example.org/a", page(i)) for i in range(6)] + [(6, None, None), (7, "x", ""), (8, "http://example.org/b", page(1)), (9, "http://other.net/", "<article><p>One</p><aside>no</aside>tail")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} is <new> today\nSecond part {i}" for i in range(6)} | {6: "", 7: "", 8: "Story 1 is <new> today\nSecond part 1", 9: "One\ntail"}


def test_template_of_a_large_host(spark):
    box = lambda i: "<div><p>Our shop is closed on all holidays.</p></div>" if i % 10 == 0 else ""
    rows = [(i, f"http://example.org/{i}", f"<body>{box(i)}<h2>Results</h2><p>Story {i} is new today</p>{'<h3>Sources</h3>' * (i % 10 == 1)}") for i in range(50)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} is new today" + "\nSources" * (i % 10 == 1) for i in range(50)}


def test_pages_without_article_keep_all_main_parts():
    text = lambda html: html_text.main_text(html_text.parse(html), set())
    assert text("<div class='main-image'>Photo</div><div class='content'><p>Story</p></div>") == "Photo\nStory"
    assert text("<div class='main-top'>One</div><div class='main-body'>Two</div>") == "One\nTwo"
    assert text("<p>Before</p><main>One<div id='main'>inner</div></main><div class='wide main'>Two</div>") == "One\ninner\nTwo"


def test_names_within_an_article():
    text = lambda html: html_text.main_text(html_text.parse(html), set())
    kept = "<section id='related-work'>Work</section><h2 id='search'>Search</h2><div class='share-price'>Price</div><div class='section' id='notices'>Law</div>"
    noise = "<div class='share'>no</div><div class='wide related-posts'>no</div><div id='comments'>no</div><div role='search'>no</div>"
    for tag in ("article", "main"):
        assert text(f"<{tag}>{kept}{noise}</{tag}>") == "Work\nSearch\nPrice\nLaw"
    assert text("<h2 id='search-results'>Results</h2><div class='ad-box'>no</div><section id='comments'>no</section>") == "Results"


def test_wrappers_named_after_what_they_hold():
    text = lambda html: html_text.main_text(html_text.parse(html), set())
    for name in ("content-sidebar-wrap", "site no-sidebar"):
        for tag in ("article", "main", "div"):
            assert text(f"<div class='{name}'><{tag}><p>The story of the day</p></{tag}><div class='sidebar'>no</div></div><div class='left-sidebar'>no</div>") == "The story of the day"
    assert text("<form><p>The whole page is in a form</p><form>") == "The whole page is in a form"


def test_stories_beside_teasers_and_titles():
    text = lambda html: html_text.main_text(html_text.parse(html), set())
    assert text("<main><p>The story is told here, beside a teaser.</p></main><article>Read on</article>") == "The story is told here, beside a teaser."
    assert text("<main><h1>Title</h1><article><p>The story is told here.</p></article></main>") == "Title\nThe story is told here."
    assert text("<h1>Site</h1><article><h1>Title</h1><p>The story.</p></article>") == "Title\nThe story."


def test_short_blocks_that_recur_within_articles(spark):
    for n in (12, 20):  # whatever the size of the host
        box = "<div>Sign up for our weekly letter</div>"
        extra = lambda i: "<div>Berlin</div><ul><li>Flour<li>Eggs</ul><h3>Sources</h3>" if i < 4 else ""
        page = lambda i: f"<body><article><h2>Day {i}</h2>{'<p>More</p>' * i}{extra(i)}<p>Story {i}</p>{box}</article>"
        rows = [(i, "http://example.org/", page(i)) for i in range(n)]
        got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        assert got == {i: f"Day {i}\n" + "More\n" * i + "Berlin\nFlour\nEggs\nSources\n" * (i < 4) + f"Story {i}" for i in range(n)}


def test_open_paragraph_below_many_elements():
    assert html_text.main_text(html_text.parse("<p>One" + "<b>" * 20 + "two<div>Three</div>"), set()) == "Onetwo\nThree"


def test_deeply_nested_page():
    assert html_text.main_text(html_text.parse("<div>" * 50_000 + "deep"), {1}) == "deep"


def test_replies(spark):
    rows = [
        ("a", "f", 1, "Shall we meet on Monday?\n\nBring the plans."),
        ("b", "f", 2, "Yes.\n\n> shall we meet\n> on MONDAY?"),
        ("c", "f", 3, "> Yes.\n>\n> > Shall we meet on Monday?\n\nFine with me."),
        ("d", "f", 4, "> Fine with me.\nThen it is settled."),
        ("e", "g", 5, "> Fine with me.\nAnother folder."),
        ("p", "f", 7, "Is the hall free?"), ("q", "g", 8, "Yes.\n\n> Is the hall free?"), ("r", "h", 9, "Good.\n\n> Yes.\n>\n> > Is the hall free?"),
        ("n", "f", None, None), (None, None, 6, "> Yes.\nlost"),
    ]
    got = {r.message_id: (r.conversation, r.depth, r.parent, r.text) for r in quotations.link_replies(spark.createDataFrame(rows, "message_id string, folder string, sent long, text string")).collect()}
    assert got == {
        "a": ("a", 0, None, "Shall we meet on Monday?\n\nBring the plans."), "b": ("a", 1, "a", "Yes."), "c": ("a", 2, "b", "Fine with me."),
        "d": ("a", 3, "c", "Then it is settled."), "e": ("a", 3, "c", "Another folder."), "n": ("n", 0, None, ""), None: (None, 0, None, "lost"),
        "p": ("p", 0, None, "Is the hall free?"), "q": ("p", 1, "p", "Yes."), "r": ("p", 2, "q", "Good."),
    }


def test_replies_in_many_similar_threads(spark):
    rows = []  # made-up mail: every thread has the same words but for one passage
    for i in range(60):
        first, second = f"Dear all,\n\nabout item {i}\n\nKind regards", "I agree.\n\nKind regards"
        quote = lambda text: "\n".join("> " + line for line in text.split("\n"))
        rows += [
            (f"a{i}", "in", i, first), (f"b{i}", "out", 100 + i, f"{second}\n\n{quote(first)}"),
            (f"c{i}", "in", 200 + i, f"Done.\n\n{quote(second)}\n>\n{quote(quote(first))}"), (f"d{i}", "in", 300 + i, f"Why?\n\n> I agree.\n>\n{quote(quote(first))}"),
            (f"e{i}", "in", 400 + i, f"> Dear all,\nHello.\n> about item {i}\nFine."),
        ]
    got = {r.message_id: (r.parent, r.conversation, r.depth) for r in quotations.link_replies(spark.createDataFrame(rows * 2, "message_id string, folder string, sent long, text string")).collect()}
    wanted = {}
    for i in range(60):
        wanted |= {f"a{i}": (None, f"a{i}", 0), f"b{i}": (f"a{i}", f"a{i}", 1), f"e{i}": (f"a{i}", f"a{i}", 1)} | {f"{x}{i}": (f"b{i}", f"a{i}", 2) for x in "cd"}
    assert got == wanted


def test_very_long_message(spark):
    text = "\n".join("> line " + str(i) for i in range(100_000)) + "\n\n" + "\n\n".join(f"own {i}" for i in range(20_000))
    rows = [("a", "f", 1, "\n".join(f"line {i}" for i in range(100_000))), ("b", "f", 2, text)]
    got = quotations.link_replies(spark.createDataFrame(rows, "message_id string, folder string, sent long, text string"))
    assert {r.message_id: r.parent for r in got.select("message_id", "parent").collect()} == {"a": None, "b": "a"}
