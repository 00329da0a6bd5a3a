"""Test wrapper induction and main-text extraction on synthetic sites."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tallyhouse.llm import wrappers
from tallyhouse.llm.extraction import extract_main_text, main_text
from tallyhouse.llm.html_tokens import parse_page
from tests.llm.corpus import assert_passed_through, documents, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"


def induce_wrapper(*pages):
    return wrappers.generalise_all([parse_page(page)[0] for page in pages])


def make_unlabelled_site(n_pages):
    """Yield (HTML, article text) pairs for a synthetic site.

    No tag or class marks the boilerplate, so only a wrapper can identify it.
    """
    rng = random.Random(4)
    for page_index in range(n_pages):
        blocks = [
            generate_text(rng, 4),
            *[generate_text(rng, 40) for _ in range(1 + page_index % 4)],
        ]
        links = "".join(
            f"<li><a href=/{n}>{generate_text(rng, 1)}</a>"
            for n in range(2 + page_index % 3)
        )
        teaser = f"<div class=right><p>{generate_text(rng, 9)}</div>" * (page_index % 2)
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        html = (
            f"<div><ul>{links}</ul></div><div class=left><h1>{blocks[0]}</h1>{body}"
            f"<div>Thanks for reading.</div></div>{teaser}<p>{'All rights reserved. ' * 40}"
        )
        yield html, "\n".join(blocks)


def test_mismatches_become_slots_optionals_and_repeats():
    wrapper = induce_wrapper(
        "<h2>Books</h2><h3>Ann</h3><dl><dt>a<dd>b<dt>c<dd>d</dl>",
        "<h2>Books</h2><h3>Bo</h3><p>new</p><dl><dt>e<dd>f</dl>",
    )
    assert wrappers.expression(wrapper) == (
        "<#page><h2>#fixed</><h3>#text</>(<p>#fixed</>)?<dl>(<dt>#text</><dd>#text</>)+</></>"
    )
    restored = wrappers.from_json(wrappers.to_json(wrapper))
    assert wrappers.expression(restored) == wrappers.expression(wrapper)


def test_prunes_rare_nodes_when_over_size_limit():
    pages = [f"<p>x</p><div class={name}>y</div>" for name in "aaaabcdefgh"]
    pruned = wrappers.prune_wrapper(induce_wrapper(*pages), most_nodes=8)
    assert wrappers.expression(pruned) == "<#page><p>#fixed</>(<div a>#fixed</>)?</>"


@pytest.mark.parametrize(
    "html, text",
    [
        ("plain &lt;text&gt;", "plain <text>"),
        ("<P>a <b>bo</b>ld\n &amp;amp; 1 < 2", "a bold &amp; 1 < 2"),
        ("a<BR>b&#233;<p>c <a href=x>d</a> e", "a\nbé\nc d e"),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><p title="a>b">y<style>z',
            "y",
        ),
        (
            "<header>h</header><nav>n</nav><article><header><h1>t</h1></header><p>a",
            "t\na",
        ),
        (
            "<article><p>a<div class='top ad'>x</div><p>b<form>f</form><aside>s</aside>",
            "a\nb",
        ),
        (
            "<article>a</article><div id=comments><article>a longer remark</article></div>",
            "a",
        ),
        (
            "<form><div class=menu>m</div><div><h1>t</h1><p>the text</div></form>",
            "t\nthe text",
        ),
        (
            "<main><p>a</p><table><tr><td>a much longer cell</table></main>",
            "a\na much longer cell",
        ),
        ("<nav>n</nav><footer>f</footer>", ""),
        ("<ul><li><a href=/>never closed</ul><p>a", "a"),
    ],
)
def test_extracts_main_text_without_wrapper(html, text):
    assert main_text(html) == text


def test_preserves_title_shared_across_articles():
    pages = [
        f"<article><h1>News</h1><p>item {n}</p><div>Tell a friend</div>"
        for n in range(9)
    ]
    assert (
        main_text(pages[0], wrappers.to_json(induce_wrapper(*pages))) == "News\nitem 0"
    )


def test_preserves_text_in_deeply_nested_markup():
    html = "<article>" + "<div>x" * 3000
    assert main_text(html, wrappers.to_json(induce_wrapper(html))) == "\n".join(
        "x" * 3000
    )


@pytest.mark.parametrize("depth", [70, 3000])
@pytest.mark.parametrize(
    "layout",
    [
        "<div><article><p>a</p>{down}{up}<p>b</p></article></div>",
        "<article><p>a</p>{down}<nav>n</nav><aside>s</aside><div class=ad>x</div><p>b</p>{up}",
        "{down}<header>h</header><article><p>a<p>b</article><p>something else{up}",
        "{down}<div class=has-sidebar><h1>a</h1><nav><a href=/>n</a></nav><p>b</div>{up}",
    ],
)
def test_extraction_is_independent_of_nesting_depth(layout, depth):
    html = layout.format(down="<div>" * depth, up="</div>" * depth)
    assert (
        main_text(html)
        == main_text(html, wrappers.to_json(induce_wrapper(html)))
        == "a\nb"
    )


TAGS = "<p> </p> <h2> </h2> <ul> <li> </ul> <div> </div> <br> {}<br>".split()


@examples(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(TAGS), max_size=25), min_size=1, max_size=5))
def test_extracts_all_article_text_in_order(tag_sequences):
    pages = [
        "<article>"
        + "".join(tag.format(f"{page_index}.{n}") for n, tag in enumerate(tags))
        for page_index, tags in enumerate(tag_sequences)
    ]
    wrapper = wrappers.to_json(induce_wrapper(*pages))
    assert all(
        main_text(page, wrapper) == "\n".join(parse_page(page)[1]) for page in pages
    )


def test_host_wrapper_succeeds_where_single_page_extraction_fails(spark):
    site = list(make_unlabelled_site(30))
    assert all(main_text(html) != text for html, text in site)
    paragraphs = [generate_text(random.Random(n), 20) for n in range(5000)]
    cases = [
        (f"https://Site.example/{n}", html, text) for n, (html, text) in enumerate(site)
    ]
    cases += [
        cases[0],
        (None, "<p>a", "a"),
        ("no host", None, ""),
        ("x://site.example", "", ""),
    ]
    cases += [
        ("x://long.example", "<p>".join(["", *paragraphs]), "\n".join(paragraphs))
    ]
    cases += [("x://mirror.example", "<h1>t</h1><p>same", "t\nsame")] * 6
    rows = [(None, url, html) for url, html, _ in cases]

    result_df = extract_main_text(documents(spark, rows, PAGE_SCHEMA))
    actual = result_df.collect()
    assert_passed_through(result_df, actual)
    assert Counter((row.url, row.html, row.text) for row in actual) == Counter(cases)
    assert all(row.n_chars == len(row.text) for row in actual)


def test_detects_rare_boilerplate_on_host_with_many_layouts(spark):
    distinct_divs = "".join(
        f"<div class={''.join(name)}>y</div>" for name in product("uvwxyz", repeat=5)
    )
    rows = []
    for page_id in range(5):
        article = f"<article><p>item {page_id}</p>"
        html_variants = [
            f"{article}<div>Tell a friend</div>",
            *[f"{article}</article><aside>{distinct_divs}"] * 2,
        ]
        rows += [(page_id, "x://site.example", html) for html in html_variants]
    pages_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 5), PAGE_SCHEMA
    )
    actual = sorted(row.text for row in extract_main_text(pages_df).collect())
    assert actual == [f"item {page_id}" for page_id, _, _ in rows]


def test_handles_empty_input(spark):
    assert extract_main_text(documents(spark, [], PAGE_SCHEMA)).collect() == []
