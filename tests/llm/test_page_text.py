"""Markup of damaged and hostile pages, and the page model against all combinations of states."""

import itertools
import time

import numpy as np
import pytest

from clinarc.llm import page_text
from clinarc.llm.labelled_pages import labelled_pages


def texts(html):
    return [t for t in page_text.Page(html).texts if t]


# Made-up markup with the faults of real pages.
@pytest.mark.parametrize("html, wanted", [
    ('<p class=x">Hello</p>', ["Hello"]),
    ('<p class="x"">Hello</p><p id=\'a\'\'>you</p>', ["Hello", "you"]),
    ('<p title="a > b">Hello</p>', ["Hello"]),
    ('<p title="never closed>Hello</p><p>you</p>', ["Hello", "you"]),
    ("<p>it's 1 < 2 and 3 > 2</p>", ["it's 1 < 2 and 3 > 2"]),
    ("<p>a</ p>b</>c<!-->d<!-- x --!>e</p>", ["abcde"]),
    ("<p>Hello</p><div class=", ["Hello"]),
    ("<title>x</title ><p>Hello</p><title>open<p>you</p>", ["Hello", "open", "you"]),
    ("<p =a/b = 'c>d' / e>Hello", ["Hello"]),
])
def test_no_markup_is_left(html, wanted):
    assert texts(html) == wanted


@pytest.mark.parametrize("part", ["<a ", "<!", "<!--", "</", "<title>", "</title ", "<title></title ", "<div>", "</p><div>", '<a b="', "<a b='\"", "<a b ", "<a b=", "< ", "&", "<p><td><x>", "<x></y>"])
def test_a_megabyte_of_open_markup_takes_seconds(part):
    model = page_text.train_page_model(labelled_pages(20))
    start = time.process_time()
    model.extract([part * (1_000_000 // len(part))])
    assert time.process_time() - start < 40


def test_marginals_equal_the_sum_over_all_states():
    model = page_text.train_page_model(labelled_pages(100))
    for html in ("", "<p>One.</p>", "<div class=menu><a href=x>Home</a></div><article><p>One two three.<p>Four</article>"):
        page = page_text.Page(html)
        own = [np.exp(sum((model.evidence[model.features[f]] for f in fs if f in model.features), np.zeros(3))) for fs in page.features]
        total = np.zeros((len(own), 3))
        for states in itertools.product(range(3), repeat=len(own)):
            weight = model.root[states[0]] * np.prod([o[s] for o, s in zip(own, states)])
            weight *= np.prod([model.children[states[parent], s] for parent, s in zip(page.parents[1:], states[1:])])
            total[np.arange(len(own)), states] += weight
        assert np.allclose(model.marginals([page]), total / total.sum(axis=1, keepdims=True))
