"""Fill-in-the-middle text, source comparison and benchmark passages against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.llm.decontamination import find_passages, n_hit, without_passages
from reviewlens.llm.divergence import Transducer, source_divergence
from reviewlens.llm.infilling import fill_in_middle, output_text, text_store, with_digests

SCHEMA = "doc_id long, text string, lang string, source string, n string, items string, rank string"
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts with rare and common words, marks, other scripts, and a very long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeénorstuÄ", k=draw.randint(1, 7))) for _ in range(60)]
    texts = [" ".join(draw.choices(words[: draw.randint(5, 60)], k=draw.randint(1, 80))) for _ in range(150)]
    return texts + [None, "", "   ", "a <P> mark", "<S>", "日本語のテキスト 😀" * 30, "x", "<", "<P", " ".join(words) * 900, texts[0], texts[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns that share names with results."""
    rows = [(i, t, None if i % 17 == 0 else f"l{i % 2}", None if i % 11 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "rare", None, "x", "y", "z")], SCHEMA).repartition(3)


def example(doc_id, text):
    """A training text by its definition: form, cuts and output."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b, c = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return "spm", low, high - low, f"<S>{c}<P>{a}<M>{b}"
    return "psm", low, high - low, f"<P>{a}<S>{c}<M>{b}"


@pytest.mark.parametrize("frame_chars", [7, 1 << 16])
def test_examples_match_their_definition_and_restore(docs, texts, frame_chars):
    filled = fill_in_middle(text_store(docs, frame_chars=frame_chars))
    whole = filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", output_text(F.col("output")).alias("out")).collect()
    assert len(whole) == len(texts) + 1
    for row in whole:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert (row.form, row.prefix_chars, row.middle_chars, row.out) == example(row.doc_id, text)
        assert row.n == len(text)
    for row in with_digests(filled).collect():
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.output_sha256 == hashlib.sha256(example(row.doc_id, text)[3].encode()).hexdigest()
    assert {row.form for row in whole} == {"plain", "psm", "spm"}


def test_no_documents_give_no_rows(docs, spark):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert with_digests(fill_in_middle(text_store(none))).count() == 0
    assert source_divergence(none).count() == 0
    assert find_passages(none, benchmark).count() == 0


def test_transducer_ranks_sorted_terms_and_shares_endings():
    draw = random.Random(1)
    terms = sorted({bytes(draw.choices(b"abc\xc3\xff", k=draw.randint(1, 6))) for _ in range(400)})
    known = Transducer(*Transducer.build(terms))
    assert known.ranks(terms).tolist() == list(range(len(terms)))
    others = [b"", b"abcabca", b"zz", b"\x00", terms[3] + b"\x00"]
    assert known.ranks(others).tolist() == [-1] * len(others)
    assert [known.term(i) for i in range(len(terms))] == terms
    endings = Transducer(*Transducer.build(sorted(a + b"ing" for a in (b"sing", b"ring", b"go"))))
    assert len(endings.final) < 3 * 4 + 1
    assert Transducer(*Transducer.build([])).ranks([b"a"]).tolist() == [-1]


def divergence(rows, least_docs, most_terms):
    """The comparison by its definition, in whole numbers."""
    held, counts = Counter(), {}
    for lang, source, text in rows:
        found = LETTERS.findall(text.translate(SMALL))
        held.update({(lang, term) for term in found})
        counts.setdefault((lang, source), Counter()).update(found)
    out = set()
    for lang in {key[0] for key in counts}:
        kept = [term for (own, term), n in held.items() if own == lang and n >= least_docs]
        own = {source: c for (of, source), c in counts.items() if of == lang}

        def share(count, total):
            return 1 + 10**9 * (count + 2) // (total + 2 * len(kept))

        def shares(counters):
            total = sum(c[t] for c in counters for t in kept)
            return {t: share(sum(c[t] for c in counters), total) for t in kept}

        usual, by_source = shares(own.values()), {source: shares([c]) for source, c in own.items()}
        for source, p in by_source.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other) for other, q in by_source.items() if other != source]
            telling = [(-((p[t] - usual[t]) ** 2 // (p[t] + usual[t])), t) for t in kept if own[source][t] and p[t] > usual[t]]
            out |= {(lang, source, "pair", item, -value, i + 1) for i, (value, item) in enumerate(sorted(pairs, key=lambda x: (x[0], x[1].encode())))}
            out |= {(lang, source, "term", item, -value, i + 1)
                    for i, (value, item) in enumerate(sorted(telling, key=lambda x: (x[0], x[1].encode()))[:most_terms])}
    return out


def test_sources_differ_as_defined(docs, monkeypatch):
    rows = [(r.lang or "", r.source or "", r.text or "") for r in docs.collect()]
    got = source_divergence(docs, least_docs=10)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == divergence(rows, 10, 10)
    # Small volumes, several readings of the texts, and blocks of a few terms must not change a thing.
    for name, value in (("VOLUME_BYTES", 40), ("READING_BYTES", 2_000), ("CELLS", 12), ("MOST_COUNTED", 5)):
        monkeypatch.setattr(f"reviewlens.llm.divergence.{name}", value)
    assert {tuple(r) for r in source_divergence(docs, least_docs=3, most_terms=4).collect()} == divergence(rows, 3, 4)


@pytest.fixture(scope="module")
def items(texts):
    """Made-up benchmark items: passages of the texts, short items, one without words, repeated ones, and one without an id."""
    long_ones = [t for t in texts if t and len(WORDS.findall(t)) > 30]
    items = [(f"i{i}", "  ".join(t.split(" ")[5:5 + 8 + i]).upper()) for i, t in enumerate(long_ones[:12])]
    return items + [("short", "X"), ("blank", " ...!"), ("null", None), ("twice", items[9][1]), ("twice", items[10][1]), (None, items[11][1]),
                    ("absent", "no text has these ten words in a row at all today"), ("a,b", "no id")]


def passages(text, items, size=10):
    """Hit words and items of a text by trying every window at every place."""
    words, hit, found = WORDS.findall((text or "").translate(SMALL)), set(), set()
    for item, other in items:
        own = WORDS.findall((other or "").translate(SMALL))
        wide = min(size, len(own))
        windows = {tuple(own[i:i + wide]) for i in range(len(own) - wide + 1)} if own else set()
        places = [i for i in range(len(words) - wide + 1) if tuple(words[i:i + wide]) in windows] if windows else []
        hit |= {i + j for i in places for j in range(wide)}
        found |= {item} if places and item is not None else set()
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("part_bytes", [1 << 24, 300])
def test_passages_match_brute_force(spark, docs, texts, items, part_bytes):
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_passages(docs, benchmark, part_bytes=part_bytes)
    rows = found.withColumn("hit", n_hit(F.col("spans"))).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        n_words, hit, names = passages(row.text, items)
        assert (row.n_words, row.hit, row["items"]) == (n_words, len(hit), names)
        assert {i for span in row.spans for i in range(span["first"], span["last"] + 1)} == hit
    assert any(row.hit for row in rows) and not all(row.hit for row in rows)


def test_found_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Keep this. One two, THREE! and keep that"), (2, None), (3, "É one two three É")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    left = without_passages(find_passages(docs, benchmark)).select("doc_id", "text").collect()
    assert dict(map(tuple, left)) == {1: "Keep this. ! and keep that", 2: None, 3: "É  É"}
