"""Repeatable samples, splits and folds.

All randomness comes from hashes of row content with a salt that names the
purpose and the seed (``unit_hash``), never from partition-seeded generators,
so a split is identical on every run and cluster layout.

* ``sample_by_id`` and ``holdout_split`` key on the review id: every copy of an
  id, and every edited repeat of it, lands on the same side, so the held-out part
  never shares a review with the training part.
* ``assign_folds`` does the same for cross-validation folds.
* ``exact_split`` cuts an exact number of test rows from a seeded shuffle of
  individual rows (copies of a row may fall on both sides).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import UNIT_HASH_RANGE, unit_hash
from reviewlens.operators.bounded import collect_bounded
from reviewlens.operators.features import exact_ceil
from reviewlens.plans.ordered import running_sums
from reviewlens.session import checkpoint_root

SIDE_TRAIN, SIDE_TEST = "train", "test"
FREQUENT = 50_000


def sample_by_id(df: DataFrame, fraction: float, salt: str = "sample", id_col: str = "id") -> DataFrame:
    """Rows whose id hashes below ``fraction``; a larger fraction only adds ids."""
    threshold = float(fraction) * UNIT_HASH_RANGE
    return df.filter(unit_hash(salt, F.col(id_col)) < F.lit(threshold))


def place_frequent(frequent: Sequence[tuple[str, int]], total: int, weights: Sequence[float]) -> tuple[dict[str, int], list[float]]:
    """The part of each frequent id, and what share of all other rows each part should get.

    Ids come in the order given, and each goes to the part that lacks most rows.
    """
    room = [total * w / sum(weights) for w in weights]
    placed = {}
    for key, count in frequent:
        part = max(range(len(room)), key=lambda i: room[i])
        placed[key] = part
        room[part] -= count
    left = [max(0.0, r) for r in room]
    return placed, [r / sum(left) for r in left] if sum(left) > 0 else [w / sum(weights) for w in weights]


def assign_parts(df: DataFrame, weights: Sequence[float], salt: str, id_col: str = "id", part_col: str = "part") -> DataFrame:
    """Every row with the number of its part; parts hold about their ``weights`` of the rows, and an id is in one part only.

    Most ids are dealt by a hash. That would miss the weights where a few ids have many rows, so ids that
    hold over 1 in ``FREQUENT`` rows are placed one by one, the largest first, where most rows are missing.
    There are at most ``FREQUENT`` of them. The result does not depend on partitioning.
    """
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    draw = unit_hash(salt, F.col("__key")) / float(UNIT_HASH_RANGE)
    counts = df.groupBy(key.alias("__key")).agg(F.count(F.lit(1)).alias("n"))
    total = df.count()
    frequent = counts.where((F.col("n") > 1) & (F.col("n") > total / FREQUENT)).withColumn("draw", draw)
    rows = sorted(collect_bounded(frequent, FREQUENT), key=lambda r: (-r["n"], r["draw"], r["__key"]))
    placed, shares = place_frequent([(r["__key"], r["n"]) for r in rows], total, weights)
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(weights) - 1)):
        part = F.when(draw < sum(shares[: i + 1]), F.lit(i)).otherwise(part)
    keyed = df.withColumn("__key", key)
    if placed:
        table = df.sparkSession.createDataFrame(list(placed.items()), "__key string, __placed int")
        keyed, part = keyed.join(F.broadcast(table), "__key", "left"), F.coalesce("__placed", part)
    return keyed.withColumn(part_col, part).drop("__key", "__placed")


def holdout_split(df: DataFrame, weights: Sequence[float] = (0.6, 0.4), seed: int = 1234,
                  id_col: str = "id", side_col: str = "side") -> DataFrame:
    """Every row with its side, ``train`` or ``test``; about ``weights[0]`` of the rows train."""
    parts = assign_parts(df, weights, f"holdout{seed}", id_col, side_col)
    return parts.withColumn(side_col, F.when(F.col(side_col) == 0, SIDE_TRAIN).otherwise(SIDE_TEST))


def split_parts(df: DataFrame, weights: Sequence[float] = (0.6, 0.4), seed: int = 1234,
                id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """(train, test) DataFrames of a two-way hold-out split."""
    parts = holdout_split(df, weights, seed, id_col, "__side")
    return tuple(parts.filter(F.col("__side") == side).drop("__side") for side in (SIDE_TRAIN, SIDE_TEST))


def assign_folds(df: DataFrame, num_folds: int = 3, seed: int = 7, id_col: str = "id",
                 fold_col: str = "fold") -> DataFrame:
    """Folds 0 to ``num_folds - 1`` of about equal size; an id is in one fold only."""
    return assign_parts(df, [1.0] * num_folds, f"fold{seed}", id_col, fold_col)


_COPIES_PER_CHUNK = 10_000


def exact_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                side_col: str = "side", columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``ceil(test_fraction * n)`` rows marked ``test``, the rest ``train``.

    Rows are ordered by a seeded 64-bit hash of their content; the first k rows
    in that order are the test rows. Identical rows are interchangeable, so the
    rows are first reduced to distinct rows with a multiplicity (map-side
    combined, so a row repeated a billion times is one row here). The distinct
    rows are written once to the checkpoint folder, ranked with bucketed running
    sums, and each distinct row then emits its copies split between the sides;
    a row with very many copies emits them in chunks spread over tasks.
    """
    spark = df.sparkSession
    cols = list(columns or df.columns)
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__m")).withColumn(
        "__h", F.xxhash64(F.lit(f"exact-split:{seed}"), *[F.col(c) for c in cols])
    )
    path = f"{checkpoint_root(spark).rstrip('/')}/exact-split-{uuid.uuid4().hex}"
    distinct.withColumn("__uid", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)

    n = int(stored.agg(F.sum("__m")).first()[0] or 0)
    k = exact_ceil(n, test_fraction)

    # The order key is a uniform hash, so its leading 12 bits cut the rows into even ranges.
    keys = stored.select("__uid", "__h", "__m", F.lit(0).alias("__g"), F.shiftright("__h", 52).alias("__bucket"))
    ranked = running_sums(keys, ["__g"], ["__h", "__uid"], ["__m"])
    decisions = ranked.select(
        "__uid",
        F.least(F.greatest(F.lit(k) - (F.col("cum___m") - F.col("__m")), F.lit(0)), F.col("__m")).alias("__t"),
    )
    joined = stored.join(decisions, "__uid", "inner")

    chunk = F.lit(_COPIES_PER_CHUNK)
    copies = (
        joined.withColumn("__c", F.explode(F.sequence(F.lit(0), F.ceil(F.col("__m") / chunk).cast("long") - 1)))
        .repartition("__uid", "__c")
        .withColumn("__i", F.explode(F.sequence(
            F.col("__c") * chunk, F.least((F.col("__c") + 1) * chunk, F.col("__m")) - 1)))
    )
    side = F.when(F.col("__i") < F.col("__t"), F.lit(SIDE_TEST)).otherwise(F.lit(SIDE_TRAIN))
    return copies.select(*cols, side.alias(side_col))
