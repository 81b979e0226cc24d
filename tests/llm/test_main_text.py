"""Main texts of web pages: parsing, the model's sums, and accuracy on layouts of held-out pages."""
import itertools
import math
import re

import numpy as np

from oplake.llm import main_text as mt

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def made_up_page(i):
    """A made-up page in one of several layouts; ``data-main`` marks the article."""
    def text(n, k=0):
        return " ".join(WORDS[(i * 7 + k + j * j) % 10] for j in range(n)).capitalize() + "."

    links = "".join(f"<li><a href=/{w}>{w}</a>" for w in WORDS[:3 + i % 4])
    body = "".join(f"<p>{text(3 + (i + k) % 25, k)}</p>" for k in range(2 + i % 5))
    menu = [f'<nav data-main="0"><ul>{links}</ul></nav>', f'<div class="menu" data-main="0"><ul>{links}</ul></div>'][i % 2]
    article = [f'<article data-main="1"><h1>{text(4)}</h1>{body}</article>', f'<div id="content" data-main="1">{body}</div>',
               f'<main data-main="1"><h1>{text(3)}</h1>{body}</main>'][i % 3]
    replies = f'<div class="{("comments", "reader-comments")[i % 2]}" data-main="0"><p>{text(9)}</p><p>{text(5)}</p></div>'
    advert = f'<div class="ad" data-main="0">{text(6)}</div>'
    return f"<body>{menu}{advert * (i % 2)}{article}{replies * (i % 4 > 1)}<footer data-main='0'>&copy; {text(4)}</footer></body>"


def test_blocks_of_untidy_pages():
    def texts(page):
        return [t for t, _, _ in mt.blocks(page)]

    assert texts('<script>var t="</p><p>no";</script><p>a&amp;amp;b\n <i>c</i>d&nbsp;e<br>f<p>g') == ["a&amp;b cd e", "f", "g"]
    assert texts("x <!-- <p>no --> y<style>p{}</style> < 3 </div></b><li>1<li>2") == ["x y < 3", "1", "2"]
    assert texts("<td title='a > b'>one</td><!-- open <p>no") == ["one"]
    assert texts("") == texts("<title>no</title> \n") == []
    assert texts("<div>" * 5000 + "deep" + "</p>" * 5000) == ["deep"]
    labels = [main for _, _, main in mt.blocks('<p>a</p><div data-main="1">b<p>c</p><p data-main="0">d</p>e</div>f')]
    assert labels == [False, True, True, False, True, False]


def paths(length):
    return itertools.product((0, 1), repeat=length)


def test_expected_labels_and_best_path_equal_sums_over_all_paths():
    rng = np.random.default_rng(4)
    steps, scores = rng.normal(size=(2, 2)), [rng.normal(size=n) for n in (5, 1, 3)]
    real = np.array([[j < len(s) for j in range(5)] for s in scores])
    padded = np.array([np.pad(s, (0, 5 - len(s))) for s in scores])
    chance, pairs = mt._expected(padded, real, steps)
    wanted = np.zeros((2, 2))
    for i, s in enumerate(scores):
        weight = {p: math.exp(sum(s[j] for j in range(len(s)) if p[j]) + sum(steps[a, b] for a, b in zip(p, p[1:], strict=False)))
                  for p in paths(len(s))}
        total = sum(weight.values())
        for j in range(len(s)):
            assert math.isclose(chance[i, j], sum(w for p, w in weight.items() if p[j]) / total)
        for p, w in weight.items():
            for a, b in zip(p, p[1:], strict=False):
                wanted[a, b] += w / total
        best = max(weight, key=weight.get)
        page = "".join(f'<p id="{"abcde"[j]}x">{j}</p>' for j in range(len(s)))
        model = mt.Model({f"name {'abcde'[j]}x": s[j] for j in range(len(s))}, steps)
        assert mt.main_blocks(page, model) == [str(j) for j in range(len(s)) if best[j]]
    assert np.allclose(pairs, wanted)


def test_texts_of_held_out_pages(spark):
    labelled = spark.createDataFrame([(made_up_page(i), "x") for i in range(150)] + [(None, "x")], "html string, url string")
    model = mt.fit(labelled)
    pages = [made_up_page(i) for i in range(150, 350)]
    rows = [(i, f"u{i}", re.sub(" data-main=..[01].", "", page), "x") for i, page in enumerate(pages)]
    odd = [(None, None, None, "x"), (-1, "u", "", None), (-2, "u", "<nav><a href=/>home</a></nav>", None), rows[0]]
    found = mt.main_text(spark.createDataFrame(rows + odd, "page_id long, url string, html string, text string"), model).collect()
    wanted = [" ".join(t for t, _, main in mt.blocks(page) if main) for page in pages]
    right = sum(r["text"] == w for r, w in zip(found, wanted, strict=False))
    assert right >= 0.97 * len(pages)
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert [r["text"] for r in found[-4:]] == ["", "", "", found[0]["text"]] and found[-4]["page_id"] is None


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert mt.main_text(empty, mt.fit(empty)).count() == 0
