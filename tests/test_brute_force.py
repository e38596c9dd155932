"""Queries without reference SQL, checked against plain-Python recomputation on the small tables."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.entities import html5

import pytest
from pyspark.ml.feature import HashingTF

from reviewlens.plans import queries

from rowsets import as_multiset

_MARKUP = re.compile(
    r"(?s)<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<[A-Za-z/](?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>"
)
_REF = re.compile(r"&(?:[A-Za-z][A-Za-z0-9]*+|#[0-9]++|#[xX][0-9A-Fa-f]++);")


def _decode(m: re.Match) -> str:
    ref = m.group(0)
    if ref.startswith("&#"):
        digits = ref[2:-1]
        cp = int(digits[1:], 16) if digits[:1] in "xX" else int(digits)
        return chr(cp) if 0 < cp <= 0x10FFFF and not 0xD800 <= cp <= 0xDFFF else "�"
    return html5.get(ref[1:], ref)


def strip_html_py(text):
    return _REF.sub(_decode, _MARKUP.sub("", text or ""))


def basic_tokens_py(text):
    low = text.lower()
    if low == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def whitespace_tokens_py(text):
    return re.findall(r"[^\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+", text)


@pytest.fixture(scope="module")
def reviews(spark, sf001):
    return [(r["id"], r["review"]) for r in queries.labeled(spark, sf001).select("id", "review").collect()]


@pytest.fixture(scope="module")
def stop_list(spark, sf001):
    return {w.lower() for w in queries.stop_words(spark, sf001)}


def test_strip_html(spark, sf001, reviews):
    expected = [{"id": i, "parsed": strip_html_py(t)} for i, t in reviews]
    got = queries.strip_html(spark, sf001).collect()
    assert as_multiset(got, ["id", "parsed"]) == as_multiset(expected, ["id", "parsed"])


def test_baseline_tokens(spark, sf001, reviews):
    expected = [{"id": i, "tokens": basic_tokens_py(strip_html_py(t))} for i, t in reviews]
    got = queries.baseline_tokens(spark, sf001).collect()
    assert as_multiset(got, ["id", "tokens"]) == as_multiset(expected, ["id", "tokens"])


def test_idf_weights(spark, sf001, reviews):
    docs = [basic_tokens_py(strip_html_py(t)) for _, t in reviews]
    df = Counter(t for d in docs for t in set(d))
    n = len(docs)
    expected = [{"term": t, "df": c, "idf": math.log((n + 1) / (c + 1))} for t, c in df.items()]
    got = queries.idf_weights(spark, sf001).collect()
    assert as_multiset(got, ["term", "df", "idf"]) == as_multiset(expected, ["term", "df", "idf"])


def test_normalize_l1(spark, sf001, reviews):
    expected = []
    for i, t in reviews:
        c = Counter(basic_tokens_py(strip_html_py(t)))
        total = sum(c.values())
        terms = sorted(c, key=lambda s: s.encode("utf-8"))
        expected.append({"id": i, "terms": terms, "weights": [c[x] / total for x in terms]})
    got = queries.normalize_l1(spark, sf001).collect()
    cols = ["id", "terms", "weights"]
    assert as_multiset(got, cols) == as_multiset(expected, cols)


def _vocab_docs(reviews, stop_list):
    return [[w for w in whitespace_tokens_py(strip_html_py(t).lower()) if w.lower() not in stop_list]
            for _, t in reviews]


def test_top_vocabulary(spark, sf001, reviews, stop_list):
    counts = Counter(w for d in _vocab_docs(reviews, stop_list) for w in d)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5000]
    expected = [{"rank": r + 1, "term": t, "count": c} for r, (t, c) in enumerate(ranked)]
    got = queries.top_vocabulary(spark, sf001).collect()
    assert as_multiset(got, ["rank", "term", "count"]) == as_multiset(expected, ["rank", "term", "count"])


def test_vocabulary_tfidf(spark, sf001, reviews, stop_list):
    docs = _vocab_docs(reviews, stop_list)
    counts = Counter(w for d in docs for w in d)
    vocab = {t for t, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5000]}
    n = len(docs)
    df = Counter(w for d in docs for w in set(d) if w in vocab)
    expected = []
    for (i, _), d in zip(reviews, docs):
        c = Counter(w for w in d if w in vocab)
        raw = {t: k * (math.log((1 + n) / (1 + df[t])) + 1) for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        terms = sorted(raw, key=lambda s: s.encode("utf-8"))
        expected.append({"id": i, "terms": terms, "weights": [raw[t] / norm for t in terms]})
    got = queries.vocabulary_tfidf(spark, sf001).collect()
    cols = ["id", "terms", "weights"]
    assert as_multiset(got, cols) == as_multiset(expected, cols)


def test_baseline_tfidf_features(spark, sf001, reviews):
    tf = HashingTF(numFeatures=1 << 20)
    docs = [Counter(tf.indexOf(w) for w in basic_tokens_py(strip_html_py(t))) for _, t in reviews]
    n = len(docs)
    df = Counter(b for d in docs for b in d)
    expected = []
    for (i, _), d in zip(reviews, docs):
        w = {b: k * math.log((n + 1) / (df[b] + 1)) for b, k in d.items()}
        keep = sorted(b for b, v in w.items() if v != 0)
        expected.append({"id": i, "indices": keep, "values": [w[b] for b in keep]})
    got = queries.baseline_tfidf_features(spark, sf001).collect()
    cols = ["id", "indices", "values"]
    assert as_multiset(got, cols) == as_multiset(expected, cols)


def test_stem_tokens_over_basic_tokens(spark, sf001, reviews):
    # The stemming UDF over a composed token expression must run (and match plain Python).
    from reviewlens.functions.porter import porter_stem

    expected = [{"id": i, "tokens": [porter_stem(w) for w in basic_tokens_py(t or "")]} for i, t in reviews]
    got = queries.stem_tokens(spark, sf001).collect()
    assert as_multiset(got, ["id", "tokens"]) == as_multiset(expected, ["id", "tokens"])
