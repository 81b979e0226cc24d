"""English text normalisation: stop words and the Snowball English (Porter2) stemmer.

The stemmer follows the published Snowball English algorithm. It is a small
per-word helper: the search operators apply it to arrays of words inside an
Arrow-batched pandas UDF, with a per-worker cache, since a log's vocabulary
is small compared with its volume.
"""
from __future__ import annotations

from functools import lru_cache

# English stop words of the database's "english" text configuration, in its order.
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her "
    "hers herself it its itself they them their theirs themselves what which who whom this that these "
    "those am is are was were be been being have has had having do does did doing a an the and but if "
    "or because as until while of at by for with about against between into through during before after "
    "above below to from up down in out on off over under again further then once here there when where "
    "why how all any both each few more most other some such no nor not only own same so than too very s "
    "t can will just don should now"
).split()

TEXT_CONFIG = "english"

_VOWELS = set("aeiouy")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_LI_ENDINGS = set("cdeghkmnrt")

# Whole words the algorithm maps directly (or leaves unchanged), before any step.
_EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie", "idly": "idl",
    "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli", "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos", "bias": "bias",
    "andes": "andes",
}
# Words left as they are after step 1a.
_AFTER_1A = {"inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"}

_STEP2 = (
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"), ("iveness", "ive"),
    ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"), ("entli", "ent"), ("ation", "ate"),
    ("alism", "al"), ("aliti", "al"), ("ousli", "ous"), ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"),
    ("anci", "ance"), ("abli", "able"), ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"),
    ("ogi", "og"), ("li", ""),
)
_STEP3 = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
)
_STEP4 = ("ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti", "ous", "ive",
          "ize", "ion", "al", "er", "ic")


def _is_vowel(word: str, i: int) -> bool:
    return word[i] in _VOWELS


def _region_after_vc(word: str, start: int) -> int:
    """Index after the first non-vowel that follows a vowel, searching from ``start``."""
    for i in range(start + 1, len(word)):
        if not _is_vowel(word, i) and _is_vowel(word, i - 1):
            return i + 1
    return len(word)


def _regions(word: str) -> tuple[int, int]:
    for prefix in ("gener", "commun", "arsen"):
        if word.startswith(prefix):
            r1 = len(prefix)
            break
    else:
        r1 = _region_after_vc(word, 0)
    r2 = _region_after_vc(word, r1) if r1 < len(word) else len(word)
    return r1, r2


def _ends_short_syllable(word: str) -> bool:
    n = len(word)
    if n == 2:
        return _is_vowel(word, 0) and not _is_vowel(word, 1)
    if n >= 3:
        return (not _is_vowel(word, n - 3) and _is_vowel(word, n - 2) and not _is_vowel(word, n - 1)
                and word[n - 1] not in "wxY")
    return False


def _is_short(word: str, r1: int) -> bool:
    return r1 >= len(word) and _ends_short_syllable(word)


def _has_vowel(part: str) -> bool:
    return any(c in _VOWELS for c in part)


def _longest(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


@lru_cache(maxsize=1 << 16)
def stem(word: str) -> str:
    """Snowball English stem of a lower-case word; words with non-Latin letters are returned as is."""
    if len(word) <= 2 or not word.isascii() or not word.isalpha():
        return word
    if word in _EXCEPTIONS:
        return _EXCEPTIONS[word]
    w = ("Y" + word[1:]) if word[0] == "y" else word
    w = w[0] + "".join("Y" if c == "y" and w[i] in _VOWELS else c for i, c in enumerate(w[1:]))
    r1, r2 = _regions(w)

    # Step 1a
    suf = _longest(w, ("sses", "ied", "ies", "us", "ss", "s"))
    if suf == "sses":
        w = w[:-2]
    elif suf in ("ied", "ies"):
        w = w[:-3] + ("i" if len(w) > 4 else "ie")
    elif suf == "s" and _has_vowel(w[:-2]):
        w = w[:-1]
    if w in _AFTER_1A:
        return w

    # Step 1b
    suf = _longest(w, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if suf in ("eed", "eedly"):
        if len(w) - len(suf) >= r1:
            w = w[: -len(suf)] + "ee"
    elif suf and _has_vowel(w[: -len(suf)]):
        w = w[: -len(suf)]
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif w.endswith(_DOUBLES):
            w = w[:-1]
        elif _is_short(w, r1):
            w += "e"

    # Step 1c
    if len(w) > 2 and w[-1] in "yY" and not _is_vowel(w, len(w) - 2):
        w = w[:-1] + "i"

    # Step 2
    suf = _longest(w, [s for s, _ in _STEP2])
    if suf and len(w) - len(suf) >= r1:
        rep = dict(_STEP2)[suf]
        stem_part = w[: -len(suf)]
        if suf == "ogi":
            if stem_part.endswith("l"):
                w = stem_part + rep
        elif suf == "li":
            if stem_part and stem_part[-1] in _LI_ENDINGS:
                w = stem_part
        else:
            w = stem_part + rep

    # Step 3
    suf = _longest(w, [s for s, _ in _STEP3])
    if suf and len(w) - len(suf) >= r1:
        if suf == "ative":
            if len(w) - len(suf) >= r2:
                w = w[: -len(suf)]
        else:
            w = w[: -len(suf)] + dict(_STEP3)[suf]

    # Step 4
    suf = _longest(w, _STEP4)
    if suf and len(w) - len(suf) >= r2:
        if suf == "ion":
            if w[:-3].endswith(("s", "t")):
                w = w[:-3]
        else:
            w = w[: -len(suf)]

    # Step 5
    if w.endswith("e"):
        before = w[:-1]
        if len(w) - 1 >= r2 or (len(w) - 1 >= r1 and not _ends_short_syllable(before)):
            w = before
    elif w.endswith("l") and len(w) - 1 >= r2 and w[:-1].endswith("l"):
        w = w[:-1]
    return w.replace("Y", "y")


def normalise_term(term: str) -> str | None:
    """A search word normalised like stored lexemes; None for an empty term or a stop word."""
    import regex

    words = regex.findall(r"\p{L}+", term or "")
    if len(words) != 1:
        return None
    word = words[0].lower()
    return None if word in STOP_WORDS else stem(word)
