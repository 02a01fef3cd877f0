import html
import re
from collections import Counter

import pytest

from portledger.llm import queries
from portledger.llm.extraction import extract_main_text
from portledger.llm.recurrence import BROADCAST_KEYS
from portledger.session import session_settings
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import prose, table

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic HTML pages mapped to their expected main text. Each is the only page on its host.
SINGLE_PAGE_CASES = {
    "<p>One &amp; two&#33; &lt;b&gt;\n\t <i>th</i>ree<br>four</p><p> </p><ul><li>a<li>b</ul>": (
        "One & two! <b> three four\na\nb"
    ),
    "<title>t</title><script>x='<p>no</p>'</script><style>p{}</style><!-- <p>no</p> -->plain": "plain",
    "<header><h1>Site</h1></header><nav>menu</nav><main><p>body</p><aside>side</aside></main><p>after": "body",
    "<article><header><h1>Title</h1><p>by me</p></header><p>text<form>join</form><footer>tags</footer></article>": (
        "Title\ntext"
    ),
    "<article><h1>T</h1><p>short</p></article><div id='comments'><article>a much longer comment</article></div>": (
        "T\nshort"
    ),
    "<div class='cookieBanner'>ok?</div><div class='shadow head'>kept</div><div role='navigation'>no</div>": "kept",
    "<form><div class='has-sidebar'><h1>Title</h1><p>the whole page is in a form</p></div></form>": (
        "Title\nthe whole page is in a form"
    ),
    "<p hidden>no<p>yes<span style='display: none'>no</span><div><svg><title>no</title></div>too": "yes\ntoo",
    "<div><a href=a>Home</a> <a href=b>About</a></div><div><p>Text with <a href=c>a link</a></p><p>end</p></div>": (
        "Text with a link\nend"
    ),
    "</div><![bogus[x]]><p>a < b</b></table><td>c": "a < b\nc",
    "<div class=x><p>top</p><p>bar</p></div><div class=y><h1>T</h1><p>the first part</p></div>"
    "<div class=y><h2>U</h2><p>more</p></div><div class=z><p>Ann</p><p>Nice!</p></div>": "T\nthe first part\nU\nmore",
    "<h1>T</h1><p>intro</p><ul><li>a long first item<li>a long second item</ul><p>end</p>": (
        "T\nintro\na long first item\na long second item\nend"
    ),
    "<div class=with-sidebar><article class=has-comments><div class=post-header><h1>T</h1></div>x</article></div>"
    "<div class=site-header>a header that is longer than the article</div>": "T\nx",
    "<article><div class='text has-ads tag-social'>body</div><div class=ad-slot>buy</div></article>": "body",
    "<div>" * 5000 + "deep": "deep",
    "<p>huge &#" + "9" * 5000 + ";": "huge \ufffd",
}


def extract_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    pages_df = table(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return [
        row["text"]
        for row in collect_rows(extract_main_text(pages_df).orderBy("page_id"))
    ]


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = {}
    for page in queries.read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected[page.page_id] = "\n".join(filter(None, texts))
    extracted = collect_rows(queries.page_texts(spark, data_dir))
    assert {row["page_id"]: row["text"] for row in extracted} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in extracted)


def test_uses_markup_heuristics_when_no_blocks_repeat(spark):
    pages = [(f"http://{i}.test/", page) for i, page in enumerate(SINGLE_PAGE_CASES)]
    assert extract_texts(spark, pages) == list(SINGLE_PAGE_CASES.values())


@pytest.mark.parametrize("broadcast_keys", ["1000", "-1"])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, broadcast_keys):
    def make_page(i: int) -> str:
        return (
            f"<div class=a>Welcome to our site</div><div class=b>Offer {i % 2}</div>"
            f"<div class=c><h2>Story {i}</h2><p>{prose(i)}</p><p>Follow us</p>"
            f"{'<p>A proverb</p>' * (i < 3)}</div>"
            f"<div class=d><h3>Readers say</h3><div>{prose(100 + i, 5)}</div></div>"
        )

    pages = [(f"https://Soup.test/{i}", make_page(i)) for i in range(6)] + [
        ("https://other.test/", make_page(0))
    ]
    with session_settings(spark, {BROADCAST_KEYS.name: broadcast_keys}):
        *same_host_texts, other_host_text = extract_texts(spark, pages)
    assert same_host_texts == [
        f"Story {i}\n{prose(i)}" + "\nA proverb" * (i < 3) for i in range(6)
    ]
    assert other_host_text.startswith("Welcome to our site\nOffer 0\nStory 0")


def test_removes_notice_outside_article_repeated_on_minority_of_host_pages(spark):
    def make_page(i: int) -> str:
        tag = ("p", "h3", "pre", "blockquote")[i % 4]
        has_notice = i < 12
        return (
            f"<div class=c><h1>Story {i}</h1><p>{prose(i)}</p></div>"
            f"<div class=c><p>{prose(100 + i, 9)}</p>{'<p>A proverb</p>' * has_notice}</div>"
        ) + f"<{tag}>This section is translated by volunteers</{tag}>" * has_notice

    texts = extract_texts(
        spark, [(f"http://a.test/{i}", make_page(i)) for i in range(40)]
    )
    assert texts == [
        f"Story {i}\n{prose(i)}\n{prose(100 + i, 9)}" + "\nA proverb" * (i < 12)
        for i in range(40)
    ]


def test_extracts_short_article_after_longer_boilerplate(spark):
    header = f"<div class=a><h1>Our site</h1><p>{prose(0)}</p></div>"
    pages = [
        (
            "http://a.test/",
            f"{header}<div class=b><p>news {i}</p><p>of day {i}</p></div>",
        )
        for i in range(5)
    ]
    assert extract_texts(spark, pages) == [f"news {i}\nof day {i}" for i in range(5)]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    exact_duplicates = [("http://a.test/", "<div>just this</div>")] * 8
    near_duplicates = [
        ("http://b.test/", f"<nav>{i}</nav><article><p>one</p><p>two</p></article>")
        for i in range(8)
    ]
    assert (
        extract_texts(spark, exact_duplicates + near_duplicates)
        == ["just this"] * 8 + ["one\ntwo"] * 8
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(seed, 20) for seed in range(5000)]
    pages = [
        (1, None, None),
        (2, "no url", ""),
        (None, None, "x"),
        (3, "", "<p>y"),
        (3, "", "<p>y"),
    ]
    pages.append((4, "http://a.test", "<p>".join(paragraphs)))
    extracted = collect_rows(
        extract_main_text(
            corpus.with_clashing_columns(table(spark, PAGES_SCHEMA, pages))
        )
    )
    corpus.assert_clashing_columns_preserved(extracted)
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (3, "y"),
        (3, "y"),
        (4, "\n".join(paragraphs)),
    ]
    assert Counter((row["page_id"], row["text"]) for row in extracted) == Counter(
        expected
    )


def test_empty_table(spark):
    assert extract_texts(spark, []) == []
