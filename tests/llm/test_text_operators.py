"""Training-text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.exact_dedup import CuckooIndex, exact_duplicates, live_digests
from reviewlens.llm.language_id import fit_languages, identify_languages
from reviewlens.llm.license_scan import license_scan
from reviewlens.llm.mixing import mix_sources
from reviewlens.llm.near_dedup import near_duplicates
from reviewlens.llm.packing import best_fit_packing, byte_tokenizer, pack, token_ids
from reviewlens.llm.repeats import LENGTH, remove_repeats
from reviewlens.llm.token_counts import PrefixCounter, count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, taken string"


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def prose() -> list[str]:
    """Invented texts: random words with copies, edited copies, a shared passage, and odd cases."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeilnorstu", k=draw.randint(2, 9))) for _ in range(900)]
    texts = [" ".join(draw.choices(words, k=draw.randint(60, 220))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=55))
    texts += [f"{t[:200]} {passage} {t[200:400]}" for t in texts[:6]]
    edited = texts[7].split()
    edited[20] = "changed"
    return texts + [texts[3], texts[3].upper(), texts[4], " ".join(edited), "", None, "   ", "!!! ...", "é" * 150, "ab " * 90, "one two"]


@pytest.fixture(scope="module")
def docs(spark, prose):
    """The texts with extra columns that share names with results."""
    rows = [(i, t, None if i % 9 == 0 else "xx", None if i % 5 == 0 else f"s{i % 4}", "x", "y") for i, t in enumerate(prose)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_copies_match_brute_force(docs, prose):
    small = [(t or "").translate({c: c + 32 for c in range(65, 91)}) for t in prose]
    got = by_id(exact_duplicates(docs))
    for i, text in enumerate(small):
        same = [j for j, other in enumerate(small) if other == text]
        assert tuple(got[i]) == (i, same[-1], len(same), i == same[-1], hashlib.sha256(text.encode()).hexdigest())


def test_cuckoo_index_grows_and_forgets():
    index, live = CuckooIndex(1), {}
    draw = random.Random(1)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for step in range(9000):
        key = draw.choice(keys)
        assert index.delete(key) == live.pop(key, None)
        if draw.random() < 0.7:
            index.insert(key, step)
            live[key] = step
    assert dict(index.entries()) == live and all(index.get(k) == live.get(k) for k in keys)


def test_digests_can_be_taken_back(spark):
    digest = bytearray(hashlib.sha256(b"a").digest())
    changes = spark.createDataFrame([(digest, 1, 2), (digest, 1, -2), (bytearray(32), 5, 1)], "digest binary, keep_id long, group_size long")
    assert [(bytes(r[0]), r[1], r[2]) for r in live_digests(changes).collect()] == [(bytes(32), 5, 1)]


def test_repeated_passages_match_brute_force(docs, prose):
    got, seen = by_id(remove_repeats(docs)), set()
    for i, text in enumerate(prose):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - LENGTH + 1):
            string = data[at:at + LENGTH]
            if string in seen:
                gone[at:at + LENGTH] = True
            seen.add(string)
        spans = len(re.findall("1+", "".join("01"[int(g)] for g in gone)))
        left = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert tuple(got[i]) == (i, len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())


def test_repeats_are_found_across_many_small_partitions(spark):
    """A passage that stands in every text, between words of its own, is found however its copies are dealt out."""
    draw = random.Random(8)
    passage = "".join(draw.choices("abcdefgh ", k=260))
    texts = ["".join(draw.choices("ijklmnop ", k=150)) + passage[i % 3:] + "".join(draw.choices("qrstuvwx ", k=150)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "23"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        got = by_id(remove_repeats(docs))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    seen = set()
    for i, text in enumerate(texts):
        gone = set()
        for at in range(len(text) - LENGTH + 1):
            if text[at:at + LENGTH] in seen:
                gone.update(range(at, at + LENGTH))
            seen.add(text[at:at + LENGTH])
        assert got[i].n_removed == len(gone)


def test_token_counts_hold_at_every_prefix(tokenizers, prose):
    counter = PrefixCounter(os.path.join(tokenizers, "piece_bpe_32k.model"))
    odd = ["  two  spaces ", "a\n\n b\t", "中文 text 😀", "</s><unk> <0x0A>", "▁ mark", " x  y"]
    for text in [*odd, *(t[:60] for t in prose if t)]:
        assert counter.table(text).tolist() == [len(counter.model.encode(text[:i + 1])) for i in range(len(text))]


def test_token_budget(docs, tokenizers, prose):
    got = by_id(count_tokens(docs, os.path.join(tokenizers, "piece_bpe_32k.model"), budget=50))
    model = PrefixCounter(os.path.join(tokenizers, "piece_bpe_32k.model")).model
    for i, text in enumerate(t or "" for t in prose):
        row = got[i]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), len(model.encode(text)), len(model.encode(text)) > 50)
        assert len(model.encode(text[:row.fit_chars])) <= 50
        assert row.fit_chars == len(text) or len(model.encode(text[:row.fit_chars + 1])) > 50
    assert row.taken == "y"


def test_packing_is_a_round_trip(docs, tokenizers, prose):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json")).encode
    rows = best_fit_packing(docs, os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), size=128, pieces_per_group=500).collect()
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 128 and len(filled) <= 1.02 * sum(filled.values()) / 128 + 1
    for i, text in enumerate(prose):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 128 for r in own[1:])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]


def test_packing_finds_a_perfect_fit():
    sequence, _ = pack(np.array([6, 5, 5, 4, 3, 3, 2, 2]), 10)
    assert sequence.max() == 2


def test_mix_reaches_targets(spark):
    sizes = {"a": 400, "b": 30, "c": 900, None: 300}
    rows = [(f"{name}{i}", " ".join(["word"] * (1 + i % 7)), name) for name, many in sizes.items() for i in range(many)]
    rows += [("none", None, "a"), ("bare", "", "empty")]
    got = mix_sources(spark.createDataFrame(rows, "id string, text string, source string"), id_col="id")
    facts = got.join(spark.createDataFrame(rows, "id string, t string, source string").drop("t"), "id").groupBy("source").agg(
        F.sum("size").alias("size"), F.max("source_size").alias("told"), F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()
    total, weights = sum(r["size"] for r in facts), {"a": 1, "b": 2, "c": 3, "empty": 1, None: 2}
    target, full = {}, set()
    while True:
        left = total - sum(3 * r["size"] for r in facts if r.source in full)
        share = left / sum(w for name, w in weights.items() if name not in full)
        more = {r.source for r in facts if r.source not in full and weights[r.source] * share > 3 * r["size"]}
        if not more:
            break
        full |= more
    for row in facts:
        wanted = 3 * row["size"] if row.source in full else weights[row.source] * share
        assert row.told == row["size"] and row.target == pytest.approx(wanted) and abs(row.taken - wanted) <= 1
    assert got.where("taken > 3 * size").count() == 0
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, got.collect()))


def test_license_phrases(spark):
    texts = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0; CC BY-NC 4.0. CC-BY-NC", None, "", "under the mit licence",
             "Permission is hereby granted, free of charge, to any person obtaining one copy of this software and associated documentation files", "cc by É nc"]
    got = by_id(license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert tuple(got[0])[1:7] == (5, 1, 1, 1, "mit", "mit")
    assert tuple(got[1])[1:7] == (16, 3, 3, 13, "apache-2,cc-by-nc", "apache-2,cc-by-nc")
    assert [tuple(got[i])[1:7] for i in (2, 3, 4, 6)] == [(n, 0, None, None, "", "") for n in (0, 0, 4, 4)]
    assert (got[5].base_labels, got[5].labels) == ("", "mit") and 0.8 <= got[5].score < 1


def test_license_notices_with_changed_words(spark):
    header = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    wanted = {
        header.format("", 3): "gpl-3", header.format("", 2): "gpl-2", header.format("Affero ", 3): "agpl-3", header.format("Lesser ", 3): "lgpl",
        header.format("", 3).replace("published", "issued").replace("either", "in"): "gpl-3",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2", "Mozilla Public License, version 1.1": "",
        "GNU General Public Licence version 3": "gpl-3", "GNU Affero General Public License version 3": "agpl-3", "GNU General Public License version 1": "",
        "This is free and unencumbered program released into the public domain": "unlicense",
    }
    got = by_id(license_scan(spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")))
    assert [got[i].labels for i in range(len(wanted))] == list(wanted.values())


def test_near_copies_share_a_class(docs, prose):
    got = by_id(near_duplicates(docs))
    runs = []
    for text in prose:
        words = re.findall(r"\w+", (text or "").lower())
        runs.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    for i in range(len(prose)):
        linked = [j for j in range(len(prose)) if runs[i] and len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]) or (prose[i] or "") == (prose[j] or "")]
        assert got[i].class_id == min(linked)


def test_no_link_is_lost_in_a_family_of_texts_from_one_template(spark):
    """Siblings share three quarters of their runs; some pairs share a little more than four fifths, but not with the rest.

    The texts are made up: runs of invented words around a common template.
    """
    draw = random.Random(12)
    template = [f"t{i}" for i in range(250)]

    def own(n):
        return [f"w{draw.getrandbits(40)}" for _ in range(n)]

    texts = []
    for _ in range(150):
        common = own(16)
        texts += [" ".join(template + common + own(24)) for _ in range(2)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    share = [[len(a & b) / len(a | b) for b in sets] for a in sets]
    linked = [min(j for j, s in enumerate(row) if s >= 0.8) for row in share]
    assert linked == [i - i % 2 for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(near_duplicates(docs))
    assert [got[i].class_id for i in range(300)] == linked


def test_languages_are_told_apart(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(table.where("doc_id % 3 != 1"), per_language=100)
    held_out = identify_languages(table.where("doc_id % 3 = 1"), model)
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 %%",)], "text string")
    assert {tuple(r) for r in identify_languages(odd, model).select("lang_pred", "score").collect()} == {("und", 0.0)}


def test_empty_tables_give_empty_results(docs, tokenizers):
    none = docs.where("doc_id < 0")
    ranks, model = (os.path.join(tokenizers, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    results = [exact_duplicates(none), remove_repeats(none), count_tokens(none, model), best_fit_packing(none, ranks), mix_sources(none),
               license_scan(none), near_duplicates(none), identify_languages(none, fit_languages(none))]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize("text", [" " * 2_000_000, "ab" + " " * 1_500_000 + "word", "x" + " \t\n" * 20_000 + "!y", "a" * 2_000_000, "!" * 1_000_000])
def test_very_long_runs_get_the_ids_of_the_vocabulary_file(tokenizers, text):
    whole = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert token_ids(byte_tokenizer(os.path.join(tokenizers, "byte_bpe_50k.tiktoken")), text) == whole
