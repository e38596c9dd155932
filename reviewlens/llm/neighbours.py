"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are fitted on a bounded sample and route every vector to one leaf
each. A query walks all trees through one shared priority queue, nearest cell
first, until the leaves it has taken hold the wanted share of all vectors. The
vectors in those leaves are then ranked by their exact cosine. How large a share
is wanted depends on the vectors, so it is measured on the sample: little for
vectors in clear groups, much for vectors that point everywhere.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved

#: Vectors that a leaf should hold, and the levels of a tree at most. Beyond these levels leaves grow with the table,
#: not in number: a query reads a share of all leaves and gets rows from each, so their number must not grow.
LEAF_ROWS, MOST_LEVELS = 100, 7
#: Vectors that are compared at once, and queries of a leaf that one task holds while the leaf's vectors pass.
NEAR_ROWS, ASKED_ROWS = 4096, 8192


class Forest:
    """Perfect binary trees of ``levels`` levels; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, sample: np.ndarray, trees: int, levels: int, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.levels, self.inner = levels, (1 << levels) - 1
        self.planes = np.zeros((trees, self.inner, sample.shape[1]), dtype=np.float32)
        self.cuts = np.zeros((trees, self.inner))
        self.shares = np.zeros((trees, self.inner + 1))
        for planes, cuts in zip(self.planes, self.cuts):
            at = np.zeros(len(sample), dtype=np.int64)
            for node in range(self.inner):
                own = np.flatnonzero(at == node)
                rows = sample[own]
                planes[node] = self.plane(rows, draw)
                along = rows @ planes[node]
                cuts[node] = np.median(along) if len(own) else 0.0
                at[own] = 2 * node + 1 + (along > cuts[node])

    @staticmethod
    def plane(rows: np.ndarray, draw: np.random.Generator) -> np.ndarray:
        """A random direction through the data: between the means of two random halves, drawn apart a few times."""
        normal = draw.standard_normal(rows.shape[1])
        for _ in range(4 if len(rows) else 0):
            along = rows @ normal
            above = along > np.median(along)
            if above.any():
                normal = rows[above].mean(axis=0) - rows[~above].mean(axis=0)
        return normal / np.linalg.norm(normal)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        found = np.empty((len(rows), len(self.planes)), dtype=np.int64)
        for tree, (planes, cuts) in enumerate(zip(self.planes, self.cuts)):
            at = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.levels):
                at = 2 * at + 1 + (np.einsum("ij,ij->i", rows, planes[at]) > cuts[at])
            found[:, tree] = at - self.inner
        return found

    def search(self, query: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """All cells as ``(tree, leaf, share)``, nearest to the query first; ``share`` of the vectors lies in the cells up to there.

        A cell is as far as the planes that part it from the query, by the sum of their squared distances.
        Trees are taken to be independent where their leaves overlap.
        """
        margins = self.planes @ query - self.cuts
        queue = [(0.0, tree, 0) for tree in range(len(margins))]
        missed = np.ones(len(margins))
        while queue:
            far, tree, node = heapq.heappop(queue)
            if node >= self.inner:
                leaf = node - self.inner
                missed[tree] = max(0.0, missed[tree] - self.shares[tree, leaf])
                yield tree, leaf, 1 - missed.prod()
                continue
            margin = margins[tree, node]
            heapq.heappush(queue, (far + max(0.0, -margin) ** 2, tree, 2 * node + 2))
            heapq.heappush(queue, (far + max(0.0, margin) ** 2, tree, 2 * node + 1))

    def cells(self, query: np.ndarray, share: float) -> list[tuple[int, int]]:
        """``(tree, leaf)`` of the nearest cells that together hold ``share`` of the vectors."""
        taken = []
        for tree, leaf, held in self.search(query):
            taken.append((tree, leaf))
            if held >= share:
                break
        return taken

    def share_for(self, recall: float, sample: np.ndarray, k: int, asked: int = 400) -> float:
        """The share of the vectors to read so that ``recall`` of the ``k`` nearest are among them.

        Measured with the first ``asked`` rows of the sample against all of it. In the whole table the nearest
        vectors are nearer than in a sample of it, so there a search finds no fewer.
        """
        leaves, reached = self.leaves(sample), []
        for at, query in enumerate(sample[:asked]):
            near = sample @ query
            near[at] = -np.inf
            open_ = {int(row) for row in np.argsort(-near)[:min(k, len(sample) - 1)]}
            for tree, leaf, held in self.search(query):
                found = {row for row in open_ if leaves[row, tree] == leaf}
                reached += [held] * len(found)
                open_ -= found
                if not open_:
                    break
        return float(np.quantile(reached, recall)) if reached else 1.0


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``id`` and ``vector`` (doubles) that have a direction: not null, not zero, finite throughout."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        finite & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull())


def best_of(near: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` vectors of ``near`` with the largest cosine to each query, the query's own row left out."""
    rows, ids = np.stack(near["vector"]), near["id"].to_numpy()
    norms, found = np.sqrt((rows * rows).sum(axis=1)), []
    for begin in range(0, len(asked), 64):  # few at a time: many rows may tie
        queries, own = np.stack(asked["vector"][begin:begin + 64]), asked["id"].to_numpy()[begin:begin + 64]
        own_norms = np.sqrt((queries * queries).sum(axis=1))
        rough = queries @ rows.T / (own_norms[:, None] * norms)
        rough[own[:, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k, None] if len(rows) > k else -np.inf
        query, row = np.nonzero((rough >= least - 1e-9) & (rough > -np.inf))
        score = (rows[row] * queries[query]).sum(axis=1) / (norms[row] * own_norms[query])  # summed alike for equal vectors, so ties stay ties
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append(pd.DataFrame({"query_id": own[query[best]], "vec_id": ids[row[best]], "score": score[best]}))
    return pd.concat(found)


def best_of_leaf(pieces: Iterable[pd.DataFrame], k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of a leaf to each of its queries. Queries come first, and few vectors are held at a time."""
    asked, near, best = [], [], pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def compared() -> pd.DataFrame:
        found = pd.concat([*([best] if len(best) else []), best_of(pd.concat(near), pd.concat(asked), k)]).drop_duplicates()
        return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    for rows in pieces:
        asked.append(rows[rows["asked"]])
        near.append(rows[~rows["asked"]])
        if sum(map(len, near)) >= NEAR_ROWS:
            best, near = compared(), []
    return compared() if sum(map(len, near)) else best


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97, trees: int = 16,
                       id_col: str = "vec_id", vector_col: str = "embedding", sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each of ``queries`` by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A row is never its own neighbour; ties go to the smaller id. Vectors that are null, zero, or
    hold a null or non-finite component take no part, nor do those of another length than most.
    The trees are fitted on about ``sample_rows`` vectors, which also tell how many leaves a query must read to find
    ``recall`` of its neighbours; every vector is indexed. A query gets ``k`` rows unless there are fewer vectors.
    The vectors of a leaf pass its queries, so no task holds a leaf, and a query gets ``k`` rows a leaf however large it is. Repeated rows count once, and of
    equal vectors only those of the ``k + 1`` smallest ids are compared: the others can't be among the nearest.
    """
    spark = vectors.sparkSession
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = usable(vectors, id_col, vector_col).distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1)
    rows = saved(rows.drop("copy"), "distinct-vectors")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = lengths[0]["n"], lengths[0]["count"]
    rows, asked = rows.where(F.size("vector") == size), usable(queries, id_col, vector_col).distinct().where(F.size("vector") == size)
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    sample = np.array([r[0] for r in rows.where(drawn < int((1 << 30) * min(1.0, sample_rows / total))).orderBy(drawn, "id")
                       .select("vector").limit(2 * sample_rows).collect()] or [[1.0] * size])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    forest = Forest(sample, trees, min(MOST_LEVELS, max(0, round(np.log2(total / LEAF_ROWS)))))

    @F.pandas_udf("array<int>")
    def leaves(found: pd.Series) -> pd.Series:
        unit = np.stack(found)
        return pd.Series(list(forest.leaves(unit / np.linalg.norm(unit, axis=1, keepdims=True))))

    indexed = saved(rows.withColumn("leaves", leaves("vector")), "indexed-vectors")
    placed = indexed.select("id", "vector", F.posexplode("leaves").alias("tree", "leaf"))
    for tree, leaf, count in placed.groupBy("tree", "leaf").count().collect():  # trees x leaves rows at most
        forest.shares[tree, leaf] = count / total
    # The second share makes sure of k + 1 vectors even if all trees put the same ones into the leaves taken.
    share = max(forest.share_for(recall, sample, k), min(1.0, trees * (k + 1) / total))

    @F.pandas_udf("array<struct<tree: int, leaf: int>>")
    def cells(found: pd.Series) -> pd.Series:
        return found.map(lambda v: [{"tree": t, "leaf": n} for t, n in forest.cells(v / np.linalg.norm(v), share)])

    sought = saved(asked.withColumn("cells", cells("vector")), "sought-cells")
    visits = sought.select("id", "vector", F.explode("cells").alias("cell")).select("id", "vector", "cell.*")
    asked_of = visits.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / ASKED_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    sides = [rows.join(F.broadcast(asked_of), ["tree", "leaf"]).select("tree", "leaf", of.alias("block"), F.lit(is_asked).alias("asked"), "id", "vector")
             for rows, of, is_asked in ((visits, block, True), (placed, every, False))]
    cell = ["tree", "leaf", "block"]

    def rank_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (piece for batch in batches for piece in batch.groupby(cell, sort=False))
        for _, of_cell in groupby(pieces, key=itemgetter(0)):
            yield best_of_leaf((rows for _, rows in of_cell), k)

    found = sides[0].union(sides[1]).repartition(*cell).sortWithinPartitions(*cell, F.desc("asked")).mapInPandas(
        rank_cells, "query_id long, vec_id long, score double")
    best = found.distinct().groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.away")).alias("score"))
