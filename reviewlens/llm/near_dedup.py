"""Near-duplicate classes by order MinHash.

A text is its runs of five words, each labelled with how often it has occurred
before. A sketch takes the few runs with the smallest hashes and keeps them in
text order, so texts share a sketch when they share runs in the same order:
likely for edited copies, unlikely for texts that share a passage. Texts that
share a sketch are first compared with the most widely shared text among them, by
an alignment of their runs within a band; this joins most classes. Then every two
texts that share a sketch and are still in different classes are looked at. Parity
bits of their runs give a lower bound on how many runs differ, so a pair is passed
over only when it cannot be linked. Of the others, first as many are aligned as it takes
to join the texts of a sketch, nearest first, and then those that are still apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import components
from reviewlens.llm.tables import few_texts_at_once, saved

RUN = 5
SKETCHES = 12
MINIMA = 3
#: A text's keys: single sketches, and three in a row, which set apart texts that share no more than a passage.
DEPTHS = (1, 3)
#: Texts of one key that a task compares with as many others at a time.
BLOCK = 512
_WORDS = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SALTS = (np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words; at most ``most`` are kept."""

    most = 50_000

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) >= self.most:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _MIX
    return x ^ x >> np.uint64(29)


def runs(text: str) -> np.ndarray:
    """Hashes of the five-word runs of a text in order, each run labelled with its earlier occurrences.

    Words are lower-cased letters and digits. A text of one to four words is one run; one without words has none.
    """
    words = _WORDS.findall(text.lower())
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    found = np.zeros(max(1, len(words) - RUN + 1), dtype=np.uint64)
    for i in range(min(RUN, len(words))):
        found = found * _MIX + hashes[i:i + len(found)]
    found = mixed(found)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if not first.all():
        place = np.arange(len(found))
        repeats = np.empty(len(found), dtype=np.uint64)
        repeats[order] = place - np.maximum.accumulate(np.where(first, place, 0))
        found = np.where(repeats > 0, mixed(found + repeats * _MIX), found)
    return found


def sketch_keys(found: np.ndarray) -> np.ndarray:
    """Keys of a text's sketches; none for a text without runs."""
    if not len(found):
        return np.zeros(0, dtype=np.int64)
    few = min(MINIMA, len(found))
    least = np.empty((SKETCHES, few), dtype=np.int64)
    for own, salt in zip(least, _SALTS):  # one by one, for a very long text has many runs
        drawn = found * salt
        drawn ^= drawn >> np.uint64(31)
        drawn *= _MIX
        own[:] = np.sort(np.argpartition(drawn, few - 1)[:few])
    sketch = np.arange(1, SKETCHES + 1, dtype=np.uint64)
    for column in found[least].T:
        sketch = mixed(sketch * _MIX + column)
    keys = []
    for depth in DEPTHS:
        key = np.full(SKETCHES, depth, dtype=np.uint64)
        for i in range(depth):
            key = mixed(key * _MIX + np.roll(sketch, -i))
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def parity_bits(found: np.ndarray) -> bytes:
    """For each hash value whether an odd number of runs has it; four to eight bits a run, a power of two.

    Two texts differ in at least as many runs as in bits.
    """
    size = max(64, 1 << (4 * len(found) - 1).bit_length()) if len(found) else 64
    counts = np.bincount((found >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def close_pairs(texts: dict[str, np.ndarray], least: float, every: bool) -> tuple[list[np.ndarray], bool]:
    """Pairs of different classes whose parity bits allow a share of ``least``; between two blocks if there are two.

    Unless ``every`` pair is wanted, those that only join texts which other pairs join already are left out; the second
    value tells if some may have been. Bits of a text twice as long are folded to the length of the shorter one.
    """
    ids, n, blocks = texts["id"], texts["n"], texts["block"]
    between = texts["first"][0] != texts["second"][0]
    _, joined = np.unique(texts["class"], return_inverse=True)
    apart = (1 - least) / (1 + least)
    words = np.array([len(bits) // 8 for bits in texts["bits"]])
    found = []
    for size in np.unique(words):
        own, longer = np.flatnonzero(words == size), np.flatnonzero(words == 2 * size)
        both = np.concatenate((own, longer))
        if len(both) < 2:
            continue
        rows = np.frombuffer(b"".join(texts["bits"][own]), dtype=np.uint64).reshape(-1, size)
        folded = np.frombuffer(b"".join(texts["bits"][longer]), dtype=np.uint64).reshape(-1, 2, size)
        rows = np.concatenate((rows, folded[:, 0] ^ folded[:, 1]))
        for i, text in enumerate(own):
            rest = both[i + 1:]
            open_ = (joined[rest] != joined[text]) & (np.minimum(n[rest], n[text]) >= least * np.maximum(n[rest], n[text]))
            if between:
                open_ &= blocks[rest] != blocks[text]
            at = np.flatnonzero(open_)
            if not len(at):
                continue
            differ = np.bitwise_count(rows[at + i + 1] ^ rows[i]).sum(axis=1, dtype=np.int64)
            at = rest[at]
            near = differ <= apart * (n[at] + n[text]) + 1e-6
            at = at[near]
            if len(at) and not every:
                at = at[np.argsort(differ[near], kind="stable")]
                groups, nearest = np.unique(joined[at], return_index=True)
                at = at[nearest]
                joined[np.isin(joined, groups)] = joined[text]
            if len(at):
                found.append(np.stack((np.minimum(ids[at], ids[text]), np.maximum(ids[at], ids[text])), axis=1))
    return found, bool(found) and not every and len(ids) > 2


def pairs_of_keys(least: float, every: bool):
    """A function of texts sorted by ``key``, ``first`` and ``second``: close pairs, and keys for which some were left out."""
    names = ["id", "n", "class", "block", "bits", "key", "first", "second"]

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in chain(batches, [None]):
            rows = rest if batch is None else batch if rest is None else pd.concat((rest, batch), ignore_index=True)
            if rows is None or not len(rows):
                continue
            columns = {name: rows[name].to_numpy() for name in names}
            turns = np.logical_or.reduce([columns[c][1:] != columns[c][:-1] for c in ("key", "first", "second")])
            edges = [0, *(np.flatnonzero(turns) + 1).tolist(), len(rows)]
            if batch is not None:  # the last group may go on
                rest = rows[edges[-2]:]
                edges.pop()
            found, open_keys = [np.zeros((0, 2), dtype=np.int64)], []
            for begin, end in zip(edges, edges[1:]):
                if end - begin > 1:
                    own, more = close_pairs({name: column[begin:end] for name, column in columns.items()}, least, every)
                    found += own
                    if more:
                        open_keys.append(columns["key"][begin])
            ends = np.concatenate(found)
            yield pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1], "key": pd.array([None] * len(ends), "Int64")})
            yield pd.DataFrame({"a": pd.array([None] * len(open_keys), "Int64"), "b": pd.array([None] * len(open_keys), "Int64"),
                                "key": np.array(open_keys, dtype=np.int64)})

    return pairs


def aligned_share(first: np.ndarray, second: np.ndarray, least: float) -> float:
    """Runs that an alignment of two texts keeps, as a share of all their different runs.

    The alignment is the longest chain of equal runs in the order of both texts. Runs may lie
    ``1 - least`` of the longer text apart; no text with a share of ``least`` needs a wider band.
    """
    _, i, j = np.intersect1d(first, second, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (1 - least) * max(len(first), len(second)) + 1
    order = np.argsort(i[near])
    places = j[near][order]
    chain = len(places)
    if chain / max(1, len(first) + len(second) - chain) >= least and (places[1:] < places[:-1]).any():
        tails = np.empty(len(places), dtype=np.int64)
        chain = 0
        for place in places:
            at = int(np.searchsorted(tails[:chain], place))
            tails[at] = place
            chain = max(chain, at + 1)
    return chain / max(1, len(first) + len(second) - chain)


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts align to a share of ``least`` or more."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        read = lru_cache(maxsize=64)(runs)
        return pd.Series([aligned_share(read(a), read(b), least) >= least for a, b in zip(left, right)], dtype=bool)

    # Written first, so that Spark knows how small the ids are before it decides whether all texts must be shuffled.
    members = saved(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id"), "compared-ids")
    needed = saved(texts.join(members, "id", "left_semi"), "compared-texts")
    left = needed.select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = needed.select(F.col("id").alias("b"), F.col("text").alias("right"))
    with few_texts_at_once(texts.sparkSession):
        return saved(pairs.join(left, "a").join(right, "b").where(alike("left", "right")).select("a", "b"), "linked-pairs")


def hub_pairs(keyed: DataFrame, least: float) -> DataFrame:
    """Pairs of texts to compare first, from ``id``, ``n`` (its runs) and ``keys``: each text with the hub of its keys.

    The hub is the text that shares its keys with most others: an unedited original among its edited copies.
    """
    single = keyed.select("id", "n", F.explode("keys").alias("key"))
    shared = saved(single.join(single.groupBy("key").agg(F.count("*").alias("others")).where("others > 1"), "key"), "shared-keys")
    drawn = shared.groupBy("id").agg(F.sum("others").alias("drawn"))
    ranked = shared.join(drawn, "id")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("drawn", -F.col("id"), "n")).alias("hub"))
    hub_id = -F.col("hub").getField("col2")
    return (shared.join(hubs, "key").where((F.col("id") != hub_id) & (
        F.least("n", "hub.n") >= least * F.greatest("n", "hub.n")))
        .select(F.col("id").alias("a"), hub_id.alias("b")).distinct())


def remaining_pairs(keyed: DataFrame, classes: DataFrame, least: float, every: bool = False) -> DataFrame:
    """Pairs ``a < b`` that share a sketch, are in different ``classes`` and may align to ``least``.

    Texts of a very common key are dealt into blocks, and each two blocks are a group of their own. Unless ``every`` pair is
    wanted, a group gives just enough of them to join its texts; rows with a ``key`` name the keys that may have more.
    """
    member = keyed.join(classes, keyed["id"] == classes["node"], "left").select(
        "id", "n", F.coalesce("component", "id").alias("class"), F.explode("keys").alias("key"))
    unsettled = member.groupBy("key").agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    blocks = F.ceil(F.col("texts") / BLOCK)
    placed = saved(member.join(unsettled, "key").select("key", "id", "n", "class", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("block")),
                   "unsettled-keys")
    dealt = placed.join(keyed.select("id", "bits"), "id").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    group = ["key", "first", "second"]
    grouped = dealt.select("id", "n", "class", "block", "bits", "key", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return grouped.repartition(*group).sortWithinPartitions(*group).mapInPandas(pairs_of_keys(least, every), "a long, b long, key long").distinct()


def near_duplicates(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
                    row_col: str | None = None) -> DataFrame:
    """Put every row into a class of near-duplicates: ``id_col``, ``text_id``, ``class_id`` and ``first``.

    ``text_id`` is the smallest id with the same text and ``class_id`` the smallest id of the
    class; ``first`` is true for one row of each class, one with that id. Two texts are linked if an alignment keeps ``least`` of their five-word runs, and a class
    holds all that links connect. Null counts as an empty text; texts without words are in a class
    only with identical ones. Ids are integers. Rows may share an id or have none: each row is a
    document of its own, and an id that stands for a class is null only if all its rows lack one. To tell
    rows apart the texts are written once more, unless ``row_col`` names a column of unique integers; it is returned as well.
    """

    @F.pandas_udf("n long, keys array<long>, bits binary")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = ((len(found), sketch_keys(found), parity_bits(found)) for found in map(runs, texts))
        return pd.DataFrame(rows, columns=["n", "keys", "bits"])

    row = [] if row_col is None else [F.col(row_col).cast("long").alias("id")]
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"), *row)
    if row_col is None:
        texts = saved(texts.withColumn("id", F.monotonically_increasing_id()), "numbered-texts")
    with few_texts_at_once(docs.sparkSession):
        rows = saved(texts.select("id", "doc", F.xxhash64("text", F.length("text")).alias("h1"), F.md5("text").alias("h2"), sketched("text").alias("s"))
                     .select("id", "doc", "h1", "h2", "s.*"), "text-sketches")
    same = saved(rows.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.min(F.struct(F.isnull("doc"), "doc", "id")).alias("text")), "distinct-texts")
    keyed = rows.join(same.select("id"), "id", "left_semi").select("id", "n", "keys", "bits")
    texts = texts.select("id", "text")

    compared = saved(hub_pairs(keyed, least), "hub-pairs").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    classes = components(verified(compared, texts, least))
    single = keyed.withColumn("keys", F.slice("keys", 1, SKETCHES))
    for every in (False, True):
        found = saved(remaining_pairs(single, classes, least, every), "remaining-pairs")
        pairs = saved(found.where("a IS NOT NULL").select("a", "b").join(compared, ["a", "b"], "left_anti"), "new-pairs")
        if not pairs.isEmpty():
            known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
            classes, compared = components(known.union(verified(pairs, texts, least))), compared.union(pairs)
        open_keys = found.where("key IS NOT NULL").select("key").distinct()
        if every or open_keys.isEmpty():
            break
        left = single.select("id", F.explode("keys").alias("key")).join(open_keys, "key").groupBy("id").agg(F.collect_list("key").alias("keys"))
        single = saved(single.drop("keys").join(left, "id"), "open-keys")

    member = saved(same.join(classes, same["id"] == classes["node"], "left").select(
        "h1", "h2", "text", F.coalesce("component", "id").alias("class")), "text-classes")
    smallest = member.groupBy("class").agg(F.min("text").alias("one"))
    number = [] if row_col in (None, id_col) else [F.col("id").alias(row_col)]
    return rows.select("doc", "id", "h1", "h2").join(member.join(smallest, "class"), ["h1", "h2"]).select(
        F.col("doc").alias(id_col), F.col("text.doc").alias("text_id"), F.col("one.doc").alias("class_id"),
        (F.col("id") == F.col("one.id")).alias("first"), *number)
