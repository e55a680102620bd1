"""Main text of pages: the parser on broken markup, the field against all labellings, and held-out pages.

All pages are made up for the tests.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from glimmer.llm.page_text import PageModel, _expectations, extract_text, fit_page_model, match_blocks, page_blocks


@pytest.mark.parametrize("html,texts", [
    (None, []), ("", []), ("  \n ", []), ("plain", ["plain"]), ("a &lt; b &amp;amp; c", ["a < b &amp; c"]),
    ("<p>one<p><b>two<br>three</p>four", ["one", "two three", "four"]),
    ("<title>t</title><script>var a='<p>x</p>'</script><p>a<b>b</b> \n c</p><!-- d -->", ["ab c"]),
    ("</div></p><ul><li>x<li>y</ul><td>z", ["x", "y", "z"]),
    ("<p>open <a href='x", ["open"]), ("<style>p{}", []), ("<template><p>no</p></template>yes", ["yes"]),
])
def test_blocks(html, texts):
    assert [b.text for b in page_blocks(html)] == texts


def test_deep_and_long_pages():
    deep = page_blocks("<div class='a'>" * 50_000 + "x" + "</i></div>" * 50_000)
    assert [b.text for b in deep] == ["x"]
    assert len(page_blocks("<p><b>word" * 50_000)) == 50_000


def test_match_blocks():
    blocks = page_blocks("<li>a</li><li>b</li><p>a</p><p>b c</p><p>d</p><li>a</li>")
    assert match_blocks(blocks, "a b  c d") == [False, False, True, True, True, False]
    assert match_blocks(blocks, "") == [False] * 6
    assert match_blocks(blocks, "a b c x") is None and match_blocks(blocks, "b c dx") is None


def test_field_matches_all_labellings():
    rng = np.random.default_rng(2)
    own, follow, sizes = rng.normal(size=(4, 3)), rng.normal(size=(2, 2)), [4, 2, 1]
    inside = np.arange(5)[:, None] < sizes
    real = np.arange(5)[:, None] <= sizes
    chance, both = _expectations(own, follow, inside, real)
    pairs = np.zeros((2, 2))
    for p, size in enumerate(sizes):
        scores = {}
        for labels in itertools.product((0, 1), repeat=size):
            chain = [0, *labels, 0]
            scores[labels] = sum(own[t, p] for t in range(size) if labels[t]) + sum(follow[a, b] for a, b in zip(chain, chain[1:]))
        total = np.logaddexp.reduce(list(scores.values()))
        for t in range(size):
            assert np.isclose(chance[t, p], sum(np.exp(s - total) for labels, s in scores.items() if labels[t]))
        for labels, s in scores.items():
            for a, b in zip([0, *labels], [*labels, 0]):
                pairs[a, b] += np.exp(s - total)
        # The decoder finds the likeliest of them.
        blocks = page_blocks("".join(f"<p class='k{chr(97 + t)}'>x" for t in range(size)))
        for t, block in enumerate(blocks):
            block.around = frozenset([str(t)])
        model = PageModel({str(t): float(own[t, p]) for t in range(size)}, follow)
        assert tuple(map(int, model.label(blocks))) == max(scores, key=scores.get)
    assert np.allclose(both, pairs.ravel())


def made_page(rng):
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    main = [words(rng.randrange(1, 30)) for _ in range(rng.randrange(1, 6))]
    box = rng.choice(["<article>{}</article>", "<div class='post'>{}</div>"])
    ad = f"<div class='ad'>{words(12)}.</div>"
    html = f"<nav><li>{words(2)}</nav>{rng.choice(['', ad])}" + box.format("".join(f"<p>{m}</p>" for m in main) + rng.choice(["", ad])) + f"<footer>{words(9)}</footer>"
    return html, " ".join(main)


def test_held_out_pages(spark):
    rng = random.Random(4)
    pages = [made_page(rng) for _ in range(300)]
    model = fit_page_model(spark.createDataFrame([*pages[:150], ("<p>a", "not on the page"), (None, "a"), ("<p>a", None)], "html string, text string"))
    rows = [(i, html, want, 7) for i, (html, want) in enumerate(pages[150:])] + [(900, None, "", 7), (901, "", "", 7), (902, "<article><p>" + "w " * 300_000, "w " * 299_999 + "w", 7)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, html string, want string, n_chars int").repartition(3), model)
    assert found.columns == ["page_id", "html", "want", "text", "n_chars"]
    got = found.collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert sum(r.text == r.want for r in got) >= 0.97 * len(got)
    assert all(r.text == r.want for r in got if r.page_id >= 900)
    assert extract_text(found.limit(0), model).collect() == []


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([("<article>a</article>", "a")], "html string, text string")
    model = fit_page_model(pages.limit(0))
    assert [r.text for r in extract_text(pages, model).collect()] == [""]
