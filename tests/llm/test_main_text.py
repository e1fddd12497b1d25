import random

from tessera.llm import main_text


def made_up_page(i, rnd):
    """An invented page: a site slogan without telling names, and an article in broken markup."""
    words = lambda n: " ".join("".join(rnd.choice(("ta", "re", "no", "li")) for _ in range(3)) for _ in range(n))
    title, first, last = words(3), words(20), words(9)
    html = (f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
            f"<nav><ul><li><a href='/'>Home {i}</a><li>News</ul></nav><div class='box1'>The best site in town</div><div class='side-bar ad'>{words(5)}</div>"
            f"<div class='content'><h1>{title}</h1><p><b>{first}<br>&amp; more &eacute;<p>{last}\n  end</div>"
            f"<div id='comments'><p>{words(4)}</p></div><footer>&copy; me</footer></body></html>")
    return html, f"{title}\n{first} & more é\n{last} end"


def test_site_template_is_removed(spark):
    rnd = random.Random(3)
    made = [made_up_page(i, rnd) for i in range(40)]
    rows = [(i, f"http://Site.example.com/{i}", html, "x") for i, (html, _) in enumerate(made)]
    rows += [(100, None, "<p>plain</p> text", "x"), (101, "http://alone.example.org", "<p>one</p><div>two", "x"), (102, "bad", None, "x"), (103, "bad", "", "x"), (103, "bad", "", "x"),
             (104, "http://big.example.org/", "<div>" * 3000 + "deep" + "<p>x</p>" * 20_000, "x")]
    rows += [(200 + i, f"http://copies.example.com/{i}", made[0][0].replace("The best site in town", ""), "x") for i in range(10)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    got = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert len(got) == len(rows) - 1
    for i, (_, want) in enumerate(made):
        assert got[i].text == want and got[i].n_chars == len(want)
    assert (got[100].text, got[101].text, got[102].text, got[103].text) == ("plain\ntext", "one\ntwo", "", "")
    assert got[104].text.startswith("deep\nx\nx") and got[205].text == made[0][1]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_marked_article_is_taken_alone():
    page = main_text.Page("<body><p>outside</p><article><header><h1>Head</h1></header><p>in &lt;side&gt;</p><aside>no</aside></article><p>after")
    assert main_text.main_blocks(page, frozenset()) == ["Head", "in <side>"]


def test_names_on_wrappers_do_not_hide_the_page():
    story = "<p>A long story about the river and its floods.</p>"
    found = lambda html: main_text.main_blocks(main_text.Page(html), frozenset())
    want = ["A long story about the river and its floods."]
    for page in (f"<html class='cookies-not-set'><body class='right-sidebar'><article>{story}</article><div class='sidebar'>Links</div>",
                 f"<body class='social'>{story}<div id='comments'>Nice</div>",
                 f"<body><div class='with-sidebar'><div>{story}</div><div class='sidebar'>Links</div></div>",
                 f"<div class='has-comments'><main>{story}</main></div>" + "<div class='links'>Other pages of this site</div>" * 9,
                 f"<main>{story}<div class='related'><article>Teaser</article></div></main>"):
        assert found(page) == want, page


def test_copies_of_a_page_keep_its_own_text(spark):
    page = lambda i: f"<body><div>The best site in town</div><div id='post-{i}'><p>Story {i} of the site</div>"
    rows = [(i, "http://example.com/", page(min(i, 200))) for i in range(300)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    assert len(got) == 300 and all(r.text == f"Story {min(r.page_id, 200)} of the site" for r in got)
