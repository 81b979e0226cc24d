"""Score texts for toxicity after undoing disguised spellings.

Words with look-alike symbols, inserted separators, drawn-out letters or spaced letters are read
as a noisy channel: a lattice holds the letters each symbol may stand for, and the Viterbi path
under a character trigram model of the corpus is the restored word. The score then rests on the
word, or beginning of a word, that speaks most clearly for a toxic text.
"""
from __future__ import annotations

import math
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplake.llm.frames import rows_to_rows, slices, stored

LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
SUBSTITUTED, SKIPPED, REPEATED = -1.0, -1.5, -0.5
PUNCTUATION, ODD_PUNCTUATION = -1.0, -8.0
REMEMBERED = 200_000
EDGES = string.punctuation + string.digits + "«»“”„’…–—¿¡§"
OUTSIDE = "".join(c for c in EDGES if c not in LOOKS_LIKE)
_REPEATED = re.compile(r"(.)\1\1")
_LETTERS = 27


def _letter_classes() -> np.ndarray:
    """Class of each character below U+0250: its base letter from 1 to 26, or 0."""
    bases = [unicodedata.normalize("NFD", chr(c).lower())[:1] for c in range(0x250)]
    return np.array([ord(b) - 96 if "a" <= b <= "z" else 0 for b in bases] + [0])


CLASSES = _letter_classes()


def letters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return CLASSES[np.minimum(codes, 0x250)]


def trigram_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a letter after two others, from all texts; 0 stands for a word's edge."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LETTERS**3, np.int64)
        for batch in slices(batches, 256):
            x = letters(" ".join(["", *(t or "" for t in batch.column(0).to_pylist()), ""]))
            total += np.bincount((x[:-2] * _LETTERS + x[1:-1]) * _LETTERS + x[2:], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["cell", "n"])

    counts = np.full(_LETTERS**3, 0.1)
    for row in docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[row["cell"]] += row["n"]
    counts = counts.reshape(_LETTERS, _LETTERS, _LETTERS)
    return np.log(counts / counts.sum(2, keepdims=True))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised word.

    Before its first and after its last letter, a symbol may also be no letter at all. That is likely for
    a bracket or an exclamation mark, and otherwise the last resort.
    """
    paths = {(0, 0): (0.0, "")}
    inner = [i for i, char in enumerate(word) if char.isalpha()] or [len(word)]
    for i, char in enumerate(word):
        new: dict[tuple[int, int], tuple[float, str]] = {}
        plain = char.isalpha()
        options = [(char, 0.0)] if plain else [(c, SUBSTITUTED) for c in LOOKS_LIKE.get(char, "")]
        for (a, b), (score, text) in paths.items():
            steps = [((b, c), score + cost + model[a, b, c], text + letter)
                     for letter, cost in options for c in (int(letters(letter)[0]),)]
            if not options or text[-1:] == char:
                steps.append(((a, b), score + (REPEATED if plain else SKIPPED), text))
            elif not plain and not inner[0] <= i <= inner[-1]:
                steps.append(((a, b), score + (PUNCTUATION if char in "(!|" else ODD_PUNCTUATION), text))
            for state, total, spelt in steps:
                if state not in new or total > new[state][0]:
                    new[state] = (total, spelt)
        paths = new
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items())[1]


def _joined(found: list[str]) -> Iterator[str]:
    """Words spelt as three or more single letters in a row."""
    for long, run in groupby(found, lambda token: len(token) > 1):
        if not long and len(spaced := "".join(run)) > 2:
            yield spaced


def tokens(text: str) -> set[str]:
    """Distinct lower-cased words of a text as written, spaced ones put together."""
    found = text.lower().split()
    return {*found, *_joined(found)}


def readings(token: str, model: np.ndarray) -> list[str]:
    """A token's word in plain spelling: without symbols around it, and with those that may be letters."""
    word, whole = token.strip(EDGES), token.strip(OUTSIDE)
    found = [word if word.isalpha() and not _REPEATED.search(word) else restore(word, model)]
    if whole != word and (word or not any(map(str.isdigit, whole))):  # not for numbers
        found.append(restore(whole, model))
    return found


class Remembered(dict):
    """Values of a function, computed once for each of the latest keys."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) > REMEMBERED:
            self.clear()
        value = self[key] = self.function(key)
        return value


def features(word: str) -> list[str]:
    """A whole word, and those beginnings of three to eight letters that go on."""
    return [word + "$", *(word[:n] for n in range(3, min(len(word), 9)))]


def evidence(toxic: float, clean: float, toxic_texts: int, clean_texts: int) -> float:
    """Cautious log-ratio of how often toxic and other texts have a feature."""
    least = max(0.0, toxic - 1.3 * math.sqrt(toxic)) + 0.1
    most = clean + 1.3 * math.sqrt(clean) + 1
    return max(0.0, math.log(least / max(1, toxic_texts)) - math.log(most / max(1, clean_texts)))


def fit(docs: DataFrame, labels: DataFrame, model: np.ndarray, most_rows: int = 20_000
        ) -> tuple[dict[str, float], float]:
    """Evidence of each feature, and the evidence from which a text counts as toxic.

    Learns from at most ``most_rows`` labelled texts, drawn by hash of their id.
    """
    spark = docs.sparkSession
    chosen = stored(labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
                    .orderBy(F.xxhash64("doc_id")).limit(most_rows), "labels")
    shared = spark.sparkContext.broadcast(model)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt = Remembered(lambda token: readings(token, shared.value))
        for batch in slices(batches):
            found = [sorted({w for x in tokens(t or "") for w in spelt[x]} - {""}) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])

    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # most_rows ids
                   .select(F.col("toxic").cast("int"), "text").mapInArrow(spell, "toxic int, words array<string>"), "words")

    def counted(only: set[str] | None) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: Counter[str] = Counter()
            for batch in batches:
                for found in batch.column(0).to_pylist():
                    own = {f for w in found for f in features(w)}
                    total.update(own if only is None else own & only)
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                                             ["feature", "n"])
        return run

    def table(toxic: int, only: set[str] | None, least: int) -> dict[str, int]:
        rows = (texts.where(F.col("toxic") == toxic).select("words").mapInArrow(counted(only), "feature string, n long")
                .groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect())
        return {row["feature"]: row["n"] for row in rows}

    size = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    toxic = table(1, None, 3)
    clean = table(0, set(toxic), 1)
    weights = {f: e for f, n in toxic.items() if (e := evidence(n, clean.get(f, 0), bad, good)) > 0}
    # A toxic text's own words must not count as evidence for it when the limit is set.
    without = {f: evidence(toxic[f] - 1, clean.get(f, 0), bad - 1, good) for f in weights}

    def strongest(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [max((own.get(f, 0.0) for w in ws for f in features(w)), default=0.0)
                 for label, ws in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                 for own in (without if label else weights,)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["toxic", "found"])

    scores = texts.mapInArrow(rows_to_rows(strongest), "toxic int, found double").toPandas().sort_values("found")
    return weights, limit(scores["found"].to_numpy(), scores["toxic"].to_numpy())


def limit(found: np.ndarray, toxic: np.ndarray) -> float:
    """The cut through ascending evidence that gets most labels right, halfway to the next value."""
    if not len(found):
        return 1.0
    right = np.concatenate([[toxic.sum()], toxic.sum() + np.cumsum(1 - 2 * toxic)])
    right[1:-1][found[1:] == found[:-1]] = -1
    best = int(np.argmax(right))
    low = found[best - 1] if best else 0.0
    return float((low + (found[best] if best < len(found) else low + 2)) / 2) or 1e-6


def toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, key: str = "doc_id") -> DataFrame:
    """Toxicity of every text, from 0 to 1, as ``labels`` (``doc_id``, ``toxic`` 0 or 1) mark it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and only the text is scored.
    Null and empty texts get a low score. Labels that are null or without a text are ignored; without
    toxic examples all scores are low. Returns one row per input row: ``doc_id``, ``score`` and
    ``predicted``, 1 from a score of 0.5 on. Where doc_ids repeat or are missing, ``key`` can name another
    column of numbers to return as ``doc_id``. An empty table gives an empty one.
    """
    model = trigram_model(docs)
    weights, cut = fit(docs, labels, model, most_rows)
    shared = docs.sparkSession.sparkContext.broadcast((model, weights, cut))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weights, cut = shared.value
        strength = Remembered(lambda token: max(weights.get(f, 0.0) for w in readings(token, model) for f in features(w)))
        for batch in slices(batches):
            found = [max(map(strength.__getitem__, tokens(t or "")), default=0.0) for t in batch.column(1).to_pylist()]
            scores = [1 / (1 + math.exp(2 * (cut - best))) for best in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(scores, pa.float64()),
                 pa.array([int(s >= 0.5) for s in scores], pa.int32())], ["doc_id", "score", "predicted"])

    return docs.select(key, "text").mapInArrow(run, "doc_id long, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are for testing only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
