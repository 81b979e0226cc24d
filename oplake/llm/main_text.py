"""The main text of web pages, by a linear-chain conditional random field over their text blocks.

A page becomes a sequence of leaf blocks: the text between two block-level tags. Each block is described by
the tags and names of the elements around it and by its own text. The model weighs these features, and how
likely text follows text, and is trained on labelled pages. The Viterbi path then tells which blocks are
the article.
"""
from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplake.llm.frames import rows_to_rows

# Elements whose content is never text of the page, inline elements, and elements without an end.
UNREAD = "script style noscript template textarea title svg iframe object"
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of a group ends an open one of the same group.
ENDS = {"li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unread>{'|'.join(UNREAD.split())})\b.*?(?:</(?P=unread)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9]*)(?P<rest>(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+)>|<[!?/a-z][^<>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)
_LABEL = re.compile(r"\bdata-main\s*=\s*[\"']?([01])")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Model:
    """Weight of each feature for the label "main", and of each pair of neighbouring labels."""
    weights: dict[str, float]
    steps: np.ndarray


def _element_features(name: str, rest: str) -> list[str]:
    found = [f"in {name}"]
    for groups in _NAMES.findall(rest):
        for part in _PART.findall("".join(groups)):
            part = part.lower()
            found += [f"name {part}", f"name {part[:4]}-"]
    return found


def _text_features(text: str, linked: int, leaf: str) -> list[str]:
    size = max(1, len(text))
    return [f"leaf {leaf}", f"size {min(10, size.bit_length())}", f"links {min(4, 4 * linked // size)}",
            f"stops {min(3, sum(map(text.count, '.!?;,')))}", f"end {text[-1:] in '.!?:…'}",
            "sign" if any(c in text for c in "©|»·›") else "plain", "always"]


def blocks(page: str, known: Container[str] | None = None) -> Iterator[tuple[str, list[str], bool]]:
    """Text, features and label of each leaf block of a page, in page order.

    Open tags and wrong nesting are put up with. Only features in ``known`` are returned, if it is given.
    The label is that of the nearest element with an attribute ``data-main``.
    """
    stack: list[tuple[str, list[str], bool]] = []
    around: Counter[str] = Counter()
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, leaf = 0, False, ""

    def close(at: int) -> None:
        for name, features, _ in stack[at:]:
            opened[name] -= 1
            for feature in features:
                around[feature] -= 1
                if not around[feature]:
                    del around[feature]
        del stack[at:]

    def block() -> Iterator[tuple[str, list[str], bool]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            own = [*_text_features(text, linked, leaf), "path " + " ".join(name for name, _, _ in stack[-3:])]
            yield text, [*around, *(f for f in own if known is None or f in known)], bool(stack) and stack[-1][2]
        parts.clear()
        linked = 0

    at = 0
    for tag in _TAG.finditer(page):
        text = page[at:tag.start()]
        at = tag.end()
        parts.append(text)
        linked += len(text) * in_link
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name == "a":
            in_link = not tag["end"]
        if name in INLINE:
            continue
        yield from block()
        leaf = name if not tag["end"] else ""
        if name in VOID:
            continue
        if tag["end"]:
            if opened[name]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name))
                leaf = stack[-1][0] if stack else ""
            continue
        if stack and (stack[-1][0] == "p" or name in ENDS and ENDS.get(stack[-1][0]) == ENDS[name]):
            close(len(stack) - 1)
        features = [f for f in _element_features(name, tag["rest"]) if known is None or f in known]
        label = _LABEL.search(tag["rest"])
        stack.append((name, features, label[1] == "1" if label else bool(stack) and stack[-1][2]))
        around.update(features)
        opened[name] += 1
    parts.append(page[at:])
    yield from block()


def train(pages: list[str], rounds: int = 200, decay: float = 1e-3) -> Model:
    """The model under which the labels of the pages are likeliest, by gradient steps."""
    found = [held for page in pages if (held := list(blocks(page)))]
    index = {f: i for i, f in enumerate(sorted({f for page in found for _, fs, _ in page for f in fs}))}
    shape = (len(found), max(map(len, found), default=1))
    label, real = np.zeros(shape, int), np.zeros(shape, bool)
    at, feature = [], []
    for i, page in enumerate(found):
        real[i, :len(page)] = True
        for j, (_, fs, main) in enumerate(page):
            label[i, j] = main
            at += [i * shape[1] + j] * len(fs)
            feature += [index[f] for f in fs]
    at, feature = np.array(at, int), np.array(feature, int)
    both = real[:, 1:]
    pairs = np.bincount((2 * label[:, :-1] + label[:, 1:])[both], minlength=4).reshape(2, 2)
    value = np.zeros(len(index) + 4)
    speed, size = np.zeros_like(value), np.zeros_like(value)
    for n in range(1, rounds + 1):
        score = np.bincount(at, value[feature], real.size).reshape(shape)
        expected, steps = _expected(score, real, value[-4:].reshape(2, 2))
        slope = np.concatenate([np.bincount(feature, ((label - expected) * real).ravel()[at], len(index)), (pairs - steps).ravel()])
        slope = slope / max(1, len(found)) - decay * value
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        value += 0.1 * speed / (1 - 0.9**n) / (np.sqrt(size / (1 - 0.99**n)) + 1e-8)
    return Model({f: float(value[i]) for f, i in index.items()}, value[-4:].reshape(2, 2))


def _expected(score: np.ndarray, real: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the label "main" for each block, and expected number of each pair of labels.

    ``score`` is that of "main"; the other label has 0. Works through all pages at once, block by block.
    """
    score, on = np.ascontiguousarray(score.T), np.ascontiguousarray(real.T)
    ahead, behind = np.zeros((2, *score.shape)), np.zeros((2, *score.shape))
    ahead[1, :1] = score[:1]
    for j in range(1, len(score)):
        for k in (0, 1):
            ahead[k, j] = np.logaddexp(ahead[0, j - 1] + steps[0, k], ahead[1, j - 1] + steps[1, k]) + k * score[j]
    for j in range(len(score) - 2, -1, -1):
        main = score[j + 1] + behind[1, j + 1]
        for k in (0, 1):
            behind[k, j] = np.logaddexp(behind[0, j + 1] + steps[k, 0], main + steps[k, 1]) * on[j + 1]
    whole = np.logaddexp(*(ahead + behind))
    after = np.stack([behind[0], score + behind[1]])
    pairs = [[np.exp(ahead[a, :-1] + steps[a, b] + after[b, 1:] - whole[:-1])[on[1:]].sum() for b in (0, 1)] for a in (0, 1)]
    return np.exp(ahead[1] + behind[1] - whole).T, np.array(pairs)


def main_blocks(page: str, model: Model) -> list[str]:
    """The blocks of a page on the "main" part of its likeliest path."""
    texts, back = [], []
    (other_other, other_main), (main_other, main_main) = model.steps.tolist()
    other = main = 0.0
    for text, features, _ in blocks(page, model.weights):
        score = sum(map(model.weights.__getitem__, features))
        stay, enter = other + other_other >= main + main_other, main + main_main >= other + other_main
        if not texts:
            other, main = 0.0, score
        else:
            other, main = (max(other + other_other, main + main_other), max(main + main_main, other + other_main) + score)
        texts.append(text)
        back.append((0 if stay else 1, 1 if enter else 0))
    label, out = int(main > other), []
    for text, came in zip(reversed(texts), reversed(back), strict=True):
        if label:
            out.append(text)
        label = came[label]
    return out[::-1]


def fit(labelled: DataFrame, most_pages: int = 2000) -> Model:
    """Train on labelled pages: column ``html``, with ``data-main`` 1 or 0 on elements inside and outside the article.

    Learns from at most ``most_pages`` pages, drawn by hash of their text. Null pages are ignored.
    """
    rows = labelled.select("html").where("html IS NOT NULL").orderBy(F.xxhash64("html"), "html").limit(most_pages)
    return train([row["html"] for row in rows.collect()])


def main_text(pages: DataFrame, model: Model) -> DataFrame:
    """The article of every page, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Character references are
    decoded, white space inside a block becomes one space, and blocks are joined by one space. Returns one row
    per input row: ``page_id``, ``url``, ``text`` and its length ``n_chars``. A null or empty page, or one
    without an article, has an empty text. Repeated rows stay. An empty table gives an empty one.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [" ".join(main_blocks(page or "", shared.value)) for page in batch.column(2).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                           pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        rows_to_rows(extract), "page_id long, url string, text string, n_chars long")
