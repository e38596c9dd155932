"""Porter stemming (Porter, 1980: steps 1a, 1b, 1c, 2, 3, 4, 5a and 5b).

The suffix rules need per-token control flow that Spark's built-in expressions
cannot express, so stemming is the one Python step of the sentiment chain. It
runs as an Arrow-batched pandas UDF over whole token arrays, and each Python
worker memoises the stems of the distinct tokens it has seen, so a corpus-wide
vocabulary is stemmed roughly once per worker rather than once per occurrence.

Any character other than a, e, i, o, u (and y after a consonant) counts as a
consonant, digits and punctuation included. Tokens of one or two characters are
left alone.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

_VOWELS = frozenset("aeiou")
_CACHE_LIMIT = 1 << 20


def _is_consonant(word: str, i: int) -> bool:
    """Whether the letter at ``i`` is a consonant. In a run of y they take turns with vowels."""
    if word[i] in _VOWELS:
        return False
    first = i
    while first and word[first] == "y" and word[first - 1] == "y":
        first -= 1
    if word[i] != "y":
        return True
    begins = first == 0 or word[first - 1] in _VOWELS  # the first y of the run is a consonant
    return begins == ((i - first) % 2 == 0)


def _vowels(word: str) -> list[bool]:
    """For each letter whether it is a vowel, in one pass."""
    found: list[bool] = []
    for letter in word:
        found.append(letter in _VOWELS or (letter == "y" and bool(found) and not found[-1]))
    return found


def _measure(stem: str) -> int:
    """m in [C](VC){m}[V]."""
    m = 0
    prev_vowel = False
    for vowel in _vowels(stem):
        if prev_vowel and not vowel:
            m += 1
        prev_vowel = vowel
    return m


def _has_vowel(stem: str) -> bool:
    return any(_vowels(stem))


def _ends_double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _ends_cvc(word: str) -> bool:
    """*o: ends consonant-vowel-consonant, the last not w, x or y."""
    if len(word) < 3:
        return False
    return (
        _is_consonant(word, len(word) - 3)
        and not _is_consonant(word, len(word) - 2)
        and _is_consonant(word, len(word) - 1)
        and word[-1] not in "wxy"
    )


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _ends_double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _ends_cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


# Suffix replacements of steps 2 and 3, each applied when the remaining stem has m > 0.
_STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)
_STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
)
# Suffixes removed in step 4 when the remaining stem has m > 1.
_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _longest_suffix(w: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if w.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _replace_step(w: str, table) -> str:
    suffix = _longest_suffix(w, [s for s, _ in table])
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) > 0:
        return stem + dict(table)[suffix]
    return w


def _step4(w: str) -> str:
    suffix = _longest_suffix(w, _STEP4)
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            w = stem
    if _measure(w) > 1 and _ends_double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


def porter_stem(word: str) -> str:
    """Porter stem of one (lower-case) token; tokens of one or two characters are kept."""
    if len(word) <= 2:
        return word
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_step(w, _STEP2)
    w = _replace_step(w, _STEP3)
    w = _step4(w)
    return _step5(w)


def porter_stem_keep_case(token: str) -> str:
    """Stem the lower-cased token, then restore the token's letter case position by position."""
    if len(token) <= 2:
        return token
    lower = token.lower()
    stem = porter_stem(lower)
    if lower == token:
        return stem
    restored = []
    for i, ch in enumerate(stem):
        if i < len(lower) and i < len(token) and lower[i] == ch:
            restored.append(token[i])
        else:
            restored.append(ch)
    return "".join(restored)


def _memoised(fn):
    """Per-process memo of token -> stem, cleared when it grows past a bound."""
    cache: dict[str, str] = {}

    def stem(token: str) -> str:
        hit = cache.get(token)
        if hit is None:
            if len(cache) >= _CACHE_LIMIT:
                cache.clear()
            hit = cache[token] = fn(token)
        return hit

    return stem


_stem_lower = _memoised(lambda token: porter_stem(token.lower()))
_stem_cased = _memoised(porter_stem_keep_case)


def _stem_series(arrays: pd.Series, keep_case: bool) -> pd.Series:
    stem = _stem_cased if keep_case else _stem_lower
    return arrays.map(
        lambda tokens: None if tokens is None else [None if t is None else stem(t) for t in tokens]
    )


# Executors need not have this package installed: the UDF and its helpers
# travel with the task, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(ArrayType(StringType()))
def _stem_arrays(arrays: pd.Series) -> pd.Series:
    return _stem_series(arrays, keep_case=False)


@F.pandas_udf(ArrayType(StringType()))
def _stem_arrays_keep_case(arrays: pd.Series) -> pd.Series:
    return _stem_series(arrays, keep_case=True)


def stem_tokens(tokens: Column, keep_case: bool = False) -> Column:
    """Porter-stem every token of an array column (Arrow-batched).

    Without ``keep_case`` the result is the stem of the lower-cased token; with
    it, the stem takes back the token's letter case position by position.
    """
    return (_stem_arrays_keep_case if keep_case else _stem_arrays)(tokens)
