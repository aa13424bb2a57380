import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fairfold.llm.html_blocks import ElementLabel, parse_html
from fairfold.llm.main_text import extract_main_text, infer_wrappers, main_text
from fairfold.llm.wrappers import (
    Term,
    align_terms,
    term_from_plain,
    generalize,
    page_expression,
)
from tests.llm.corpora import random_words, with_conflicting_columns

PAGE_SCHEMA = "url string, html string, text string"


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><h1>A &amp; B</h1><p>one\n two<b>s</b><p>x&lt;y < z<br>w</article>",
            "A & B\none twos\nx<y < z\nw",
        ),
        (
            "<title>t</title><script>var a='</p>'</script><!-- <p>no</p> --><p title='a>b'>yes<style>p{}",
            "yes",
        ),
        (
            "<nav>menu</nav><div class='ad-slot'>buy it all now</div><article><p>A.</p></article><footer>f",
            "A.",
        ),
        (
            "<article><p>story</p><aside>more</aside><form>mail</form><div id=comments><p>first!</p></div>",
            "story",
        ),
        (
            "<article><header><h1>Title</h1><p>by me</p></header><p>go <button>x</button>on</p>",
            "Title\ngo on",
        ),
        (
            "<form><div class='has-sidebar'><p>all of the page</p></div></form>",
            "all of the page",
        ),
        (
            "<div><p>some prose</p><ul><li>item<li>next</ul><ol><li><a href=x>link</a></ol></div>",
            "some prose\nitem\nnext",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("just text", "just text"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(10),
)
def test_extracts_main_text_from_single_page(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><p>a</p><section id=related-work><h2>Related work</h2><p>b</section></article>",
            "a\nRelated work\nb",
        ),
        (
            "<article><h2 id=social-effects>Effects</h2><p>a</p><h2 id=notice>Notice</h2><p>b",
            "Effects\na\nNotice\nb",
        ),
        (
            "<article><p>a</p><div id=related-reading><p><a href=x>b</a></div><div class=related-posts><p>c</div>",
            "a",
        ),
        (
            "<article><header><h1>T</h1><p>The lead paragraph.</p><p class=date>May 1</header><p>a",
            "T\nThe lead paragraph.\na",
        ),
        (
            "<article><header><h1>By the sea</h1><p>By now it is known.</header><p>a",
            "By the sea\nBy now it is known.\na",
        ),
        (
            "<article><p>a</p><table><tr><td><a href=x>France</a></td><td>67</td></table></article>",
            "a\nFrance\n67",
        ),
        (
            f"<main><section class=intro><p>a</section><section class=body><p>{'b' * 90}</section></main>",
            f"a\n{'b' * 90}",
        ),
        (
            "<p>one <my-term>two</my-term> three</p><div><my-term>four</my-term> five</div>",
            "one two three\nfour five",
        ),
        (
            "<site-footer>a long line of small print</site-footer><my-story> <p>a</p><p>b</p></my-story>",
            "a\nb",
        ),
    ],
    ids=range(9),
)
def test_preserves_article_content(html, text):
    assert main_text(html) == text


@given(st.text("abc", max_size=30), st.text("abc", max_size=30))
def test_alignment_finds_longest_common_subsequence(left, right):
    lcs_lengths = [0] * (len(right) + 1)
    for left_tag in left:
        prev_row = list(lcs_lengths)
        for i, right_tag in enumerate(right):
            lcs_lengths[i + 1] = (
                prev_row[i] + 1
                if left_tag == right_tag
                else max(prev_row[i + 1], lcs_lengths[i])
            )
    pairs = align_terms(
        *([Term(ElementLabel(tag)) for tag in side] for side in (left, right))
    )
    assert sum(a == b for a, b in pairs) == sum(map(all, pairs)) == lcs_lengths[-1]
    assert [
        "".join(pair[side].label.tag for pair in pairs if pair[side]) for side in (0, 1)
    ] == [left, right]


def test_aligns_long_sequences_and_detects_long_repeated_groups():
    terms = [Term(ElementLabel("pq"[i % 2])) for i in range(5000)]
    assert (
        sum(
            map(
                all,
                align_terms(
                    [Term(ElementLabel("a")), *terms], [Term(ElementLabel("b")), *terms]
                ),
            )
        )
        == 5000
    )
    fragment = "".join(
        f"<div class={name * 2}>x</div>" for name in "abcdefghijklmnopqrstuvw"
    )
    (group,), _ = page_expression(parse_html(fragment * 3))[0][1:3]
    assert group.repeated and len(group.parts) == 23


def test_keeps_shared_headings_and_is_unaffected_by_duplicate_rows(spark):
    rows = []
    for host, tag in (("a", "article"), ("b", "div")):
        template = f"<{tag}><h1>Dish %d</h1><div>Print</div><h2>Ingredients</h2><p>%d eggs</p></{tag}>"
        rows += [
            (
                f"//{host}.example.org",
                template % (n, n),
                f"Dish {n}\nIngredients\n{n} eggs",
            )
            for n in range(5)
        ]
    rows += [
        (
            "//c.example.org",
            "<article><p>one</p><div>only here</div></article>",
            "one\nonly here",
        )
    ] * 4
    rows += [("//c.example.org", "<article><p>two</p></article>", "two")]
    actual = extract_main_text(
        spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr("*", "text AS host")
    ).collect()
    assert sorted((row.text, row.host) for row in actual) == sorted(
        (text, text) for *_, text in rows
    )


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "div",
                "<li>",
                "<svg>",
                "<!--",
                " ",
                "=",
                '"',
                "&#",
                "<a href",
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_mismatches_become_optional_and_repeated_groups():
    first, _ = page_expression(
        parse_html("<h1>a</h1><p>b</p><dl><dt>c<dd>d<dt>e<dd>f</dl>")
    )
    second, _ = page_expression(parse_html("<h1>g</h1><h2>h</h2><p>i</p><p>j</p>"))
    assert generalize(first, second).pattern() == (
        "<html><h1>#text</h1>(<h2>#text</h2>)?(<p>#text</p>)+(<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>)?</html>"
    )


def make_non_semantic_page(
    rng: random.Random, n_paragraphs: int, n_words: int
) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page whose markup does not identify its boilerplate."""

    def random_text(count: int) -> str:
        return " ".join(random_words(rng, count))

    title = random_text(3)
    paragraphs = [random_text(n_words) for _ in range(n_paragraphs)]
    comments = "".join(
        f"<div class=u><h4>{random_text(1)}</h4><p>{random_text(30)}</p></div>"
        for _ in range(rng.randint(0, 6))
    )
    html = f"""<div class=q><p>{"We store data on your device. " * 30}</p></div><div class=r>{random_text(12)}</div>
        <div class=s><h1>{title}</h1><div class=v>Print this page</div><p>{"<p>".join(paragraphs)}</div>
        <div class=t>{comments}</div>"""
    return html, "\n".join([title, *paragraphs])


def test_host_wrapper_extracts_main_text_from_non_semantic_markup(spark):
    rng = random.Random(0)
    sizes = [(rng.randint(1, 8), 40) for _ in range(40)] + [(1, 2)]
    rows = [
        (f"https://A.example.org/{n}", *make_non_semantic_page(rng, *size))
        for n, size in enumerate(sizes)
    ]
    assert main_text(rows[-1][1]) != rows[-1][2]
    long_page = "//c.example.org", "<p>line" * 50_000, "\n".join(["line"] * 50_000)
    rows += [
        rows[0],
        long_page,
        (None, "<p>alone</p>", "alone"),
        ("http://a.example.org", None, ""),
        ("", "", ""),
    ]
    rows += [("http://b.example.org", "<article><p>copied</p></article>", "copied")] * 9
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA)
    ).selectExpr("*", "text AS wanted", "1 AS host")

    actual = extract_main_text(pages).collect()
    assert len(actual) == len(rows)
    assert [row.text for row in actual] == [row.wanted for row in actual]

    wrappers = dict(infer_wrappers(pages).collect())
    assert wrappers == dict(infer_wrappers(pages.repartition(9)).collect())
    assert (
        "(<div u><h4>#text</h4><p>#text</p></div>)*"
        in term_from_plain(json.loads(wrappers["a.example.org"])).pattern()
    )
    assert extract_main_text(pages.filter("false")).collect() == []


def test_uses_all_pages_when_host_has_too_many_layouts_for_one_expression(spark):
    rng = random.Random(1)

    def make_page_row(layout: str, n_words: int) -> tuple[str, str, str]:
        html, text = make_non_semantic_page(rng, 1, n_words)
        # Empty containers with random class names give every page a large, unique DOM structure.
        filler = "".join(
            f"<div class={''.join(rng.choices('xyz', k=16))}></div>" for _ in range(600)
        )
        return "//a.example.org", f"<div class={layout}>{html}</div>{filler}", text

    rows = [
        make_page_row(layout, n_words)
        for layout in ("one", "two", "three")
        for n_words in (90, 90, 90, 90, 2)
    ]
    rows += [("//a.example.org", None, ""), ("//b.example.org", "<p>plain", "plain")]
    wrappers = infer_wrappers(spark.createDataFrame(rows, PAGE_SCHEMA))
    rows += [make_page_row("two", 2), ("//a.example.org", "<p>unseen", "unseen")]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA)
    ).selectExpr("*", "text AS wanted")

    actual = extract_main_text(pages, wrappers).collect()
    assert len(actual) == len(rows)
    assert [row.text for row in actual] == [row.wanted for row in actual]


@pytest.mark.parametrize("depth", [64, 20_000])
def test_deeply_nested_pages_preserve_element_labels_and_text(depth):
    menu = "<nav><a href=x>a long menu</a></nav>"
    assert (
        main_text(
            "<div>" * depth + f"{menu}<article><p>A</p></article><footer>f</footer>"
        )
        == "A"
    )
    assert main_text("<div><p>line</p>" * depth + menu).split("\n") == ["line"] * depth


def test_infers_wrapper_for_deeply_nested_pages(spark):
    rng = random.Random(2)
    samples = [
        make_non_semantic_page(rng, 1, n_words) for n_words in (90, 90, 90, 90, 2)
    ]
    pages = spark.createDataFrame(
        [("//a.example.org", "<div>" * 3000 + html, text) for html, text in samples],
        PAGE_SCHEMA,
    )
    assert sorted(row.text for row in extract_main_text(pages).collect()) == sorted(
        text for _, text in samples
    )
