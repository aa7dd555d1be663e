"""Reading odd pages, and the model's probabilities against full enumeration."""

from __future__ import annotations

import time
from itertools import product

import numpy as np
import pytest

from matchup.llm import pages


def extract(html):
    tree = pages.read_page(html)
    content, _ = pages.Forest([tree]).marginals(pages.START, pages.START_PAIRS)
    return pages.content_text(tree, (content > 0.5).tolist())


@pytest.mark.parametrize("html, blocks", [
    # Elements without an end tag hide nothing after the next block element.
    ("<article><p>one<svg><path d=1>two<p>three</article>", ["one", "three"]),
    ("<article><p>one<iframe src=x><p>two</p></article>", ["one", "two"]),
    # An iframe holds plain characters, so it ends at the first end tag, whatever is before that.
    ("<article><p>one<iframe src=x><p>no</p><iframe src=y>no</iframe></article>", ["one"]),
    ("<article><select><option>no<p>one</p><select><option>no</select></article>", ["one"]),
    # Elements within their like end together.
    ("<article><p>one<template><p>no<template>no</template>no</template> two</p></article>", ["one two"]),
    ("<article><p>one<svg><svg/>no</svg> two</p></article>", ["one two"]),
    ("<article><p>one</p><script>x = '<p>no</p><script>'</script><p>two", ["one", "two"]),
    # Adverts within a line go, and the rest of the line stays.
    ("<article><p>one <span class='ad banner'>no <span>no</span></span>two <b class=x>three</b></p></article>", ["one two three"]),
    # Tags that never end.
    ("<article><p>one</p><p>two <a href=\"http://ex", ["one", "two"]),
    ("<article><p title='a > b'>one</p>", ["one"]),
])
def test_odd_elements(html, blocks):
    assert extract(html) == blocks


@pytest.mark.parametrize("unit", ["<a ", '<a ="<b "=', "<!", "</ ", "<svg>", "<svg ", "<script>", "<template>x</template>", "<p>", "</p>", "<i class=ad>", "<!--", "='"])
def test_long_page_takes_time_by_its_length(unit):
    start = time.monotonic()
    pages.read_page("<p>one " + unit * (2_000_000 // len(unit)) + "</b>" * 1000)
    assert time.monotonic() - start < 20


def test_marginals_equal_enumeration():
    tree = pages.read_page("<div class=post><p>one <span class=ad>two</span></p><ul><li>three</ul></div><nav>four</nav>")
    rng = np.random.default_rng(3)
    weights, pairs = rng.normal(size=len(pages.START)), rng.normal(size=pages.START_PAIRS.shape)
    own = [weights[x].sum() for x in tree.features]
    total, expected = 0.0, np.zeros(len(own))
    for labels in product((0, 1), repeat=len(own)):
        score = sum(w for w, label in zip(own, labels, strict=True) if label) + sum(
            pairs[int(tree.tags[i] in pages.INLINE), labels[tree.parents[i]], labels[i]] for i in range(1, len(own)))
        total += np.exp(score)
        expected += np.exp(score) * np.array(labels)
    content, _ = pages.Forest([tree]).marginals(weights, pairs)
    assert len(own) == 7 and np.allclose(content, expected / total)
