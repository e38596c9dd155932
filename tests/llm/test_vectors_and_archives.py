"""Nearest neighbours and revisit resolution on small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reviewlens.llm import neighbours
from reviewlens.llm.neighbours import nearest_neighbours
from reviewlens.llm.revisits import canonical_url, resolve_revisits


def nearest(rows, k):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i, own in enumerate(ids):
        score = unit @ unit[i]
        order = [j for j in np.lexsort((ids, -np.round(score, 12))) if j != i][:k]
        yield int(own), ids[order].tolist()


def found_neighbours(table, queries):
    got: dict[int, list[int]] = {}
    for row in sorted(nearest_neighbours(table, queries).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(got[row.query_id])
    return got


def test_neighbours_without_structure_are_found(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.standard_normal(24).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[0][1]) for i in range(400)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0])]
    table = spark.createDataFrame(rows + rows[:9] + odd, "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 50 = 0 OR vec_id > 9000")
    wanted = {own: near for own, near in nearest(rows, 5) if own % 50 == 0}
    got = found_neighbours(table, queries)
    assert got.keys() == wanted.keys() and {len(near) for near in got.values()} == {5}
    assert got[0] == [3000, 3001, 3002, 3003, 3004] and got[3100] == [0, 3000, 3001, 3002, 3003]
    assert sum(len(set(got[q]) & set(wanted[q])) for q in wanted) >= 0.9 * 5 * len(wanted)


def test_neighbours_of_few_vectors_are_all_of_them(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.standard_normal(4).tolist()) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found_neighbours(table, table) == dict(nearest(rows, 5))
    assert nearest_neighbours(table.where("vec_id < 0"), table).count() == 0
    assert nearest_neighbours(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2


def test_a_query_gets_rows_from_no_more_leaves_of_a_larger_table(spark, monkeypatch):
    visited, taken = [], neighbours.Forest
    monkeypatch.setattr(neighbours, "Forest", lambda sample, trees, levels: visited.append(levels) or taken(sample, trees, levels))
    for n in (12_800, 38_400):
        table = spark.range(n).select(F.col("id").alias("vec_id"), F.array(*[F.randn(seed) for seed in range(4)]).alias("embedding"))
        neighbours.nearest_neighbours(table, table.where("vec_id = 0"), trees=2)
    assert visited[0] == visited[1]


def test_vectors_of_a_leaf_pass_its_queries_in_pieces(monkeypatch):
    draw = np.random.default_rng(6)
    rows = pd.DataFrame({"id": range(300), "vector": list(draw.standard_normal((300, 5)))})
    both = pd.concat([rows[:20].assign(asked=True), rows.assign(asked=False)])
    monkeypatch.setattr(neighbours, "NEAR_ROWS", 64)
    found = neighbours.best_of_leaf((both[begin:begin + 30] for begin in range(0, len(both), 30)), 5)
    wanted = dict(nearest(list(zip(rows["id"], rows["vector"])), 5))
    assert len(found) == 20 * 5
    assert {own: near["vec_id"].tolist() for own, near in found.groupby("query_id")} == {own: wanted[own] for own in range(20)}


def test_url_forms_of_a_page_agree(spark):
    forms = ["http://www.Site.org:80/a/?b=2&a=1&utm_source=x#top", "https://site.org/a?a=1&b=2", "//site.org/a/index.html?b=2&a=1", " site.org/a?a=1&gclid=z&b=2"]
    rows = spark.createDataFrame([(f,) for f in forms], "url string").select(canonical_url(F.col("url")))
    assert {r[0] for r in rows.collect()} == {"site.org/a?a=1&b=2"}
    pages = ["s.org/a", "s.org/a.html", "s.org/a?ref=1", "s.org/a?ref=2", "s.org/A", "s.org/a/b", "s.org"]
    rows = spark.createDataFrame([(p,) for p in pages], "url string").select(canonical_url(F.col("url")))
    assert len({r[0] for r in rows.collect()}) == len(pages)


def test_revisits_take_the_latest_earlier_response(spark):
    start = datetime(2024, 1, 1, 12)

    def row(number, kind, hours, url="http://s.org/a", etag=None, body=None, **more):
        return (number, kind, url, None if hours is None else start + timedelta(hours=hours), None, {"ETag": etag, **more}, body)

    rows = [
        row(1, "response", 0, etag='"x"', body="one", **{"Content-Length": "3", "Age": "1"}), row(2, "response", 30, etag='"y"', body="two"),
        row(3, "revisit", 5, "https://www.s.org/a/", 'W/"x"', **{"age": "9", "content-length": "0"}), row(4, "revisit", 31, etag='"x"'),
        row(5, "revisit", 31, etag='"y"'), row(6, "revisit", 0, etag='"x"'), row(7, "revisit", 100), row(8, "revisit", None), row(9, "revisit", 9, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, kind string, url string, fetched_at timestamp, digest string, headers map<string,string>, body string")
    got = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert {i: (r.response_id, r.outcome, r.body) for i, r in got.items()} == {
        3: (1, "resolved", "one"), 4: (2, "changed", None), 5: (2, "resolved", "two"), 6: (None, "missing", None),
        7: (2, "unchecked", "two"), 8: (None, "missing", None), 9: (None, "missing", None)}
    assert got[3].headers == {"etag": 'W/"x"', "age": "9", "content-length": "3"}
    assert resolve_revisits(table.where("record_id < 0")).count() == 0

    # Repeated responses, and columns named like those that the join adds, change nothing.
    odd = table.union(table.where("kind = 'response'")).withColumns({"response_id": F.lit(5), "stored": F.lit("x"), "page": F.lit(1)})
    assert sorted(r.record_id for r in resolve_revisits(odd).collect()) == sorted(got)
    assert {r.record_id: (r.response_id, r.body) for r in resolve_revisits(odd).collect()} == {i: (r.response_id, r.body) for i, r in got.items()}


def latest_response(records, revisit):
    earlier = [r for r in records if r[1] == "response" and r[2] == revisit[2] and r[3] < revisit[3]]
    return max(earlier, key=lambda r: (r[3], r[0]), default=(None,))[0]


def test_revisits_match_a_search_through_all_responses(spark):
    draw = np.random.default_rng(8)
    start = datetime(2024, 1, 1)
    records = [(i, "response" if draw.random() < 0.4 else "revisit", f"s.org/{draw.integers(4)}",
                start + timedelta(hours=int(draw.integers(200))), None, None, f"body {i}") for i in range(300)]
    table = spark.createDataFrame(records, "record_id long, kind string, url string, fetched_at timestamp, digest string, headers map<string,string>, body string")
    got = {r.record_id: (r.response_id, r.body) for r in resolve_revisits(table).collect()}
    wanted = {r[0]: latest_response(records, r) for r in records if r[1] == "revisit"}
    assert got == {i: (found, None if found is None else f"body {found}") for i, found in wanted.items()}
