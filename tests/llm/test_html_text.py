"""Tests for main-text extraction on synthetic pages, with weights fitted on a separate synthetic set."""

from __future__ import annotations

from itertools import combinations_with_replacement

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapewire.llm import html_text
from tapewire.llm.html_tokens import tokenize_html
from tests.llm.corpus import (
    collect_sorted,
    create_df,
    generate_text,
    with_clashing_columns,
)

MENU = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 5 + "</ul>"
FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
CHATTER = generate_text(3, 300)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
TEXT = f"Title\n{FIRST}\n{SECOND}\nEnd."

CASES = {
    "semantic elements": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><aside>{CHATTER}</aside>"
        "<footer>All rights reserved</footer>",
        TEXT,
    ),
    "comments longer than the article": (
        f"<div>{BODY}</div><div id='readerComments'><p>{CHATTER}</div>",
        TEXT,
    ),
    "nothing but divisions": (
        f"<div>Welcome back</div><div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>Small print</div>",
        TEXT,
    ),
    "furniture within the article": (
        f"<article><header><h1>Title</h1></header><p>{FIRST}"
        f"<div class='ad-slot'>Buy <div>this</div> now</div><p>{SECOND}"
        "<form>Sign up<input></form><p hidden>Unseen<p>End.<footer>Filed under</footer></article>",
        TEXT,
    ),
    "wrappers with misleading names": (
        f"<body class='sidebar'><form><div class='page has-sidebar'><div class=menu-push><main>{BODY}",
        TEXT,
    ),
    "a misleading name around the article": (
        f"<div class='sidebar-left'><article>{BODY}</article>",
        TEXT,
    ),
    "references, inline tags and white space": (
        "<article><p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600; un<b>bro</b>ken <a title='>'>link</a> 1 < 2 "
        "<script>if (a<b) write('</p>')</script><!-- <p>x --><style>p{}</style>end<br><p>&amp;amp;</article>",
        "a&b <p> é😀 unbroken link 1 < 2 end\n&amp;",
    ),
    "teasers and nameless comments in the main element": (
        f"<main><article><p>{FIRST}</article><article>{BODY}</article><div><p>{CHATTER}</div></main>",
        TEXT,
    ),
    "a title ahead of the declared content": (
        f"<p>Welcome<h1>Title</h1><div class=entry-content><p>{FIRST}</div><div><p>{SECOND}</div>",
        f"Title\n{FIRST}",
    ),
    "lists": (
        f"<article><p>{FIRST}<ul><li>One<li>Two</ul></article>",
        f"{FIRST}\nOne\nTwo",
    ),
    "stray and cut-off tags": (f"</div></p><P>{FIRST}</b><a href='cut", FIRST),
    "an endless reference": ("<p>a &#" + "9" * 5000 + "; b", "a \ufffd b"),
    "very long and deep": (
        "<article>" + f"<div><p>{FIRST}" * 5000,
        "\n".join([FIRST] * 5000),
    ),
    "plain text": ("just  words", "just words"),
    "only furniture": (f"<title>Title</title><nav>{MENU}</nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def weights(spark) -> dict[str, float]:
    pages = [(None, None)]
    for n, wrapper in enumerate(["article", "div"] * 10):
        blocks = [generate_text((n, block), 5 + 10 * block) for block in range(4)]
        body = (
            "<h1>{}</h1><p>{}</p><aside></aside><ul><li>{}</li></ul><p>{}</p>".format(
                *blocks
            )
        )
        boilerplate = f"<div>{generate_text(n, 4)}</div><div>{MENU}</div>"
        pages.append(
            (
                f"{boilerplate}<{wrapper}>{body}</{wrapper}>{boilerplate}",
                "\n".join(blocks),
            )
        )
    return html_text.fit_token_weights(
        create_df(spark, "html string, text string", pages)
    )


@pytest.fixture(scope="module")
def extracted(spark, weights) -> list:
    pages = create_df(
        spark,
        "name string, html string",
        [(name, page) for name, (page, _) in CASES.items()] * 2,
    )
    return collect_sorted(
        html_text.extract_main_text(with_clashing_columns(pages), weights), "name"
    )


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert [row.text for row in extracted if row.name == name] == [CASES[name][1]] * 2


def test_fitted_weights_reward_words_and_penalize_tags(weights):
    assert all(
        (weight > 0) == token_type.startswith("word")
        for token_type, weight in weights.items()
    )
    assert weights["word paragraph unmarked"] > 10 * weights["word link unmarked"]
    assert weights["tag division unmarked"] < 10 * weights["tag break unmarked"]


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, stop = html_text.find_max_subarray(scores)
    all_ranges = combinations_with_replacement(range(len(scores) + 1), 2)
    assert sum(scores[start:stop]) == max(sum(scores[a:b]) for a, b in all_ranges)


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <a ' = <nav> <main> <!-- --> & &# x <li> <![".split()
        )
    )
)
def test_tokenizer_handles_malformed_html(fragments):
    assert all(
        token.words == len(token.text.split())
        for token in tokenize_html("".join(fragments))
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, "html string, text string", [])
    assert (
        html_text.extract_main_text(
            empty_df, html_text.fit_token_weights(empty_df)
        ).collect()
        == []
    )
