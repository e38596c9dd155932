"""Readers and writers: round trips keep quotes, tabs, newlines, backslashes and non-ASCII text."""

from __future__ import annotations

import os

import pytest

from reviewlens.sources import readers

# Made-up review rows with awkward characters.
NASTY = [
    ("1_8", "1", 'He said "hi"<br />x \\ back\\slash \\" end\\'),
    ("2_3", " 1", "tab\there\nnewline\r\ncrlf"),
    ("3_2", "pos", ""),
    ("4_9", None, None),
    ("5_7", "1.0", "é 😀   中文 x"),
    ('6_"q"', "8", '""'),
]


def write_review_file(path, header, rows):
    def field(v):
        if v is None:
            return ""
        return '"' + v.replace("\\", "\\\\").replace('"', '\\"') + '"'

    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\t".join(header) + "\n")
        for row in rows:
            fh.write("\t".join(field(v) for v in row) + "\n")


def test_labeled_tsv_round_trip(spark, workdir):
    path = os.path.join(workdir, "labeled.tsv")
    # Columns in another order than usual: binding is by header name.
    write_review_file(path, ["review", "id", "label"], [(r, i, l) for i, l, r in NASTY])
    got = {r["id"]: (r["label"], r["review"]) for r in readers.read_labeled_tsv(spark, path).collect()}
    assert got["1_8"] == (1.0, NASTY[0][2])
    assert got["2_3"] == (1.0, NASTY[1][2])
    assert got["3_2"] == (None, None)
    assert got["4_9"] == (None, None)
    assert got["5_7"] == (1.0, NASTY[4][2])
    assert got['6_"q"'] == (8.0, '""')


def test_unlabeled_tsv_requires_header_columns(spark, workdir):
    path = os.path.join(workdir, "unlabeled.tsv")
    write_review_file(path, ["id", "text"], [("1_1", "x")])
    with pytest.raises(ValueError):
        readers.read_unlabeled_tsv(spark, path)


def test_json_reader_declared_schema(spark, workdir):
    path = os.path.join(workdir, "reviews.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"id": 71719476738, "label": 1.0, "review": "I&#39;m fine", "extra": 3}\n')
        fh.write('{"id": 2, "review": "no label"}\n')
        fh.write('{"id": 3, "label": 0}\n')
    df = readers.read_reviews_json(spark, path)
    assert [f.simpleString() for f in df.schema.fields] == ["id:bigint", "label:double", "review:string"]
    rows = {r["id"]: r for r in df.collect()}
    assert rows[71719476738]["review"] == "I&#39;m fine"
    assert rows[2]["label"] is None and rows[3]["review"] is None
