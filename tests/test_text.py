"""Text operators on hand-written cases, including null, empty, non-ASCII and very long text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.functions.porter import porter_stem, porter_stem_keep_case, stem_tokens


def one_column(spark, values, ddl="t string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, fn, values, ddl="t string"):
    return [r[0] for r in one_column(spark, values, ddl).select(fn(F.col("t"))).collect()]


def test_strip_html_cases(spark):
    got = apply(spark, T.strip_html, [
        "a<br />b &amp; c", "1 < 2", "&amp;lt;", None, "",
        "x &eacute; &#233; &#xE9; &#128512; &foo; & y",
        '<!-- note -->keep<a href="x>y">t</a><?pi?><!DOCTYPE html>',
        "open <!-- never closed",
        "<script>var s = '</p>';</script>after",
    ])
    assert got == [
        "ab & c", "1 < 2", "&lt;", "", "",
        "x é é é \U0001F600 &foo; & y",
        "keept",
        "open ",
        "var s = '';after",
    ]


def test_strip_html_output_has_no_tags(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/labeled_reviews.parquet")
    left = reviews.select(T.strip_html(F.col("review")).alias("p")).filter(F.col("p").rlike("<[A-Za-z/][^>]*>"))
    assert left.count() == 0


def test_tokenize_basic(spark):
    got = apply(spark, T.tokenize_basic, [" A  b\tC. ", "", "  ", None, "ÉCOLE x y"])
    assert got == [["", "a", "", "b", "c."], [""], [], [""], ["école", "x y"]]


def test_tokenize_whitespace(spark):
    got = apply(spark, T.tokenize_whitespace, [" A  b\tC. ", "", "   ", None, "a b c​d"])
    assert got == [["A", "b", "C."], [], [], [], ["a", "b", "c​d"]]


def test_tokenize_social_keeps_social_tokens(spark):
    [tokens] = apply(spark, T.tokenize_social, ["@sam It isn't bad :-) #film http://x.co/a?b=1 <3"])
    assert tokens == ["@sam", "It", "isn't", "bad", ":-)", "#film", "http://x.co/a?b=1", "<3"]


def test_tokenize_words_treebank(spark):
    [tokens] = apply(spark, T.tokenize_words, ["I don't mind."])
    assert tokens == ["I", "do", "n't", "mind", "."]


def test_mark_negation(spark):
    df = one_column(spark, ["not good , never fun . fine", "Not good", "Don't go isn't. x", "", "DON'T stop"])
    got = [r[0] for r in df.select(T.mark_negation(T.tokenize_whitespace(F.col("t")))).collect()]
    assert got == [
        ["not", "good_NEG", ",_NEG", "never_NEG", "fun_NEG", ".", "fine"],
        ["Not", "good"],
        ["Don't", "go_NEG", "isn't._NEG", "x_NEG"],
        [],
        ["DON'T", "stop"],
    ]


def _negation_by_scan(tokens):
    out, scope = [], False
    for t in tokens:
        if not scope:
            out.append(t)
            scope = "n't" in t or t in T.NEGATION_CUES
        elif t in T.CLAUSE_END_MARKS:
            out.append(t)
            scope = False
        else:
            out.append(t + "_NEG")
    return out


def test_mark_negation_matches_left_to_right_scan_on_corpus(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/labeled_reviews.parquet")
    rows = reviews.select(
        T.tokenize_whitespace(F.col("review")).alias("t"),
        T.mark_negation(T.tokenize_whitespace(F.col("review"))).alias("m"),
    ).collect()
    assert any(any(x.endswith("_NEG") for x in r["m"]) for r in rows)
    for r in rows:
        assert r["m"] == _negation_by_scan(r["t"])


def test_remove_stopwords_ignores_case_keeps_order(spark):
    df = spark.createDataFrame([(["The", "not", "the_NEG", "bad_NEG", ".", "", "the"],)], "t array<string>")
    [got] = [r[0] for r in df.select(T.remove_stopwords(F.col("t"), ["the", "NOT", "a"])).collect()]
    assert got == ["the_NEG", "bad_NEG", ".", ""]


@pytest.mark.parametrize("word,stem", [
    ("caresses", "caress"), ("ponies", "poni"), ("hopping", "hop"), ("happy", "happi"), ("sky", "sky"),
    ("generalizations", "gener"), ("loved_neg", "loved_neg"), ("relational", "relat"), ("agreed", "agre"),
    ("controll", "control"), ("roll", "roll"), ("filing", "file"), ("a", "a"), ("is", "is"), ("", ""),
    ("électricité", "électricité"),
])
def test_porter_published_examples(word, stem):
    assert porter_stem(word) == stem
    assert len(porter_stem(word)) <= len(word)


def test_stem_keeps_case():
    assert porter_stem_keep_case("Ponies") == "Poni"
    assert porter_stem_keep_case("Loved_NEG") == "Loved_NEG"


def test_stem_tokens_udf(spark):
    df = spark.createDataFrame([(["caresses", "Ponies"],), ([],), (None,)], "t array<string>")
    rows = df.select(stem_tokens(F.col("t")).alias("a"), stem_tokens(F.col("t"), keep_case=True).alias("b")).collect()
    assert [r["a"] for r in rows] == [["caress", "poni"], [], None]
    assert [r["b"] for r in rows] == [["caress", "Poni"], [], None]


def test_ngrams(spark):
    df = spark.createDataFrame([(["x"],), (["a", "b", "c"],), ([],), (["", "b"],)], "t array<string>")
    assert [r[0] for r in df.select(T.ngrams(F.col("t"), 2)).collect()] == [[], ["a b", "b c"], [], [" b"]]
    assert [r[0] for r in df.select(T.ngrams(F.col("t"), 3)).collect()] == [[], ["a b c"], [], []]
    assert [r[0] for r in df.select(T.ngrams(F.col("t"), 1)).collect()] == [["x"], ["a", "b", "c"], [], ["", "b"]]


def test_long_document_is_linear(spark):
    # A made-up 20,000-word review with negations and markup.
    words = " ".join(["not good <br /> fine . great &amp; fun"] * 2500)
    df = one_column(spark, [words])
    out = df.select(
        F.size(T.mark_negation(T.tokenize_whitespace(T.strip_html(F.col("t"))))).alias("n"),
        F.size(T.ngrams(T.tokenize_whitespace(F.col("t")), 3)).alias("g"),
    ).first()
    assert out["n"] == 2500 * 7
    assert out["g"] == 2500 * 9 - 2


def test_term_runs(spark):
    df = spark.createDataFrame([(1, ["b", "a", "b", "c", "a", "b"]), (2, []), (3, [""])], "i int, t array<string>")
    rows = T.with_term_runs(df, "t", "terms", "counts").orderBy("i").collect()
    assert [(r["terms"], r["counts"]) for r in rows] == [(["a", "b", "c"], [2, 3, 1]), ([], []), ([""], [1])]
