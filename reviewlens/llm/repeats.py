"""Removing passages that repeat anywhere in a corpus, with a sparse suffix array.

Sorting the suffixes of every byte would move each text a hundred times over. A
suffix takes part only where a hash of its first ``LEAD`` bytes is the smallest
within a window. The window is such that every string of ``LENGTH`` bytes
holds one of these anchors, at the same place in each of its copies. So:

1. Anchored suffixes are range-partitioned by sampled splitters of their leading
   bytes' hash and sorted within each partition. Neighbours with the same
   surroundings repeat as a whole.
2. Where neighbours lead alike but their surroundings differ, the surroundings
   are sorted the same way, and all strings of ``LENGTH`` bytes in them are compared.
3. What a batch of sorted rows cannot decide at its borders is compared across them.

No step holds more than one batch of rows, however often a passage repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved

LENGTH = 100
LEAD = 32
WINDOW = LENGTH - LEAD + 1
BEFORE = WINDOW - 1  # bytes before an anchor that a string holding it can reach
AROUND = BEFORE + LENGTH
BLOCK = 8  # strings at so many neighbouring places are compared across tables by what they have in common first

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two adjoining or overlapping strings from the hashes of both."""
    found = (left ^ left >> _SHIFT) * _STEP + right
    return found ^ found >> np.uint64(32)


def doubled(found: np.ndarray, size: int, until: int) -> np.ndarray:
    """From hashes of all strings of ``size`` bytes along the last axis, those of all strings of ``until`` bytes."""
    while size < until:
        step = min(size, until - size)
        found = joined(found[..., :-step], found[..., step:])
        size += step
    return found


def sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, hashes of their leading bytes, and hashes of their surroundings."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    lead = doubled(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1, LEAD)
    border = np.zeros(WINDOW - 1, np.uint64)
    least = np.concatenate((border, sliding(lead, WINDOW, np.minimum), border))
    places = np.flatnonzero(sliding(least, WINDOW, np.maximum) == lead)
    whole = (places >= BEFORE) & (places + LENGTH <= len(text))
    around = np.empty(len(places), np.uint64)
    if whole.any():
        wide = doubled(lead, LEAD, 128)
        start = places[whole] - BEFORE
        around[whole] = joined(wide[start], wide[start + AROUND - 128])
    for i in np.flatnonzero(~whole):
        start = max(0, places[i] - BEFORE)
        near = text[start:places[i] + LENGTH] + int(places[i] - start).to_bytes(2, "little")
        around[i] = int.from_bytes(hashlib.blake2b(near, digest_size=8).digest(), "little")
    return places, lead[places], around


def anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for ids, texts in ((batch["id"][i:i + 500], batch["text"][i:i + 500]) for i in range(0, len(batch), 500)):
            found = [anchors(text.encode("utf-8", "replace")) for text in texts]
            yield pd.DataFrame({
                "lead": np.concatenate([f[1] for f in found]).view(np.int64), "around": np.concatenate([f[2] for f in found]).view(np.int64),
                "id": np.repeat(ids.to_numpy(), [len(f[0]) for f in found]), "place": np.concatenate([f[0] for f in found])})


def starts_of(flags: np.ndarray) -> np.ndarray:
    """For each row the index of the last row at or before it that is flagged."""
    return np.maximum.accumulate(np.where(flags, np.arange(len(flags)), 0))


def sorted_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows sorted by ``lead``, ``around``, ``id`` and ``place``: the anchors that repeat.

    ``whole`` marks those whose surroundings stand earlier too. The others are the first of their surroundings in a
    batch, and have neighbours with the same lead or may have some in the next batch.
    """
    for batch in batches:
        lead, around, ids, place = (batch[c].to_numpy() for c in ("lead", "around", "id", "place"))
        new_lead = np.concatenate(([True], lead[1:] != lead[:-1]))
        new_around = new_lead | np.concatenate(([True], around[1:] != around[:-1]))
        first = starts_of(new_around)
        whole = (ids != ids[first]) | (place != place[first])
        group = np.cumsum(new_lead) - 1
        kinds = np.bincount(group, weights=new_around)[group]
        open_ended = (group == 0) | (group == group[-1])
        kept = whole | new_around & ((kinds > 1) | open_ended)
        yield batch[["lead", "id", "place"]][kept].assign(whole=whole[kept])


def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around the anchors of each text, padded to one length; ``left`` and ``right`` tell how many are its own."""
    names = ["lead", "id", "place", "left", "right", "near"]
    for batch in batches:
        rows: list[tuple] = []
        for text, doc, leads, places in zip(batch["text"], batch["id"], batch["leads"], batch["places"]):
            text = text.encode("utf-8", "replace")
            for lead, place in zip(leads.tolist(), places.tolist()):
                left, near = min(BEFORE, place), text[max(0, place - BEFORE):place + LENGTH]
                rows.append((lead, doc, place, left, len(near) - left, near.rjust(len(near) + BEFORE - left, b"\0").ljust(AROUND, b"\0")))
            if len(rows) > 20_000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)


def by_lead(batches: Iterator[pd.DataFrame], most: int = 40_000) -> Iterator[tuple[pd.DataFrame, bool, bool]]:
    """Cut sorted rows between leads; a lead with over ``most`` rows, and those at the ends of a partition, are cut anywhere.

    Tells for each table whether its first and its last lead may go on outside it.
    """
    rest, before = None, True
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        lead = rows["lead"].to_numpy()
        end = int(np.argmax(lead == lead[-1])) if len(rows) else 0
        if end:
            yield rows[:end], before, False
            rest, before = rows[end:], False
        elif len(rows) > most:
            yield rows, True, True
            rest, before = None, True
        else:
            rest = rows
    if rest is not None and len(rest):
        yield rest, before, True


def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From surroundings sorted by ``lead``, ``id`` and ``place``: runs of places where a string starts that stands earlier.

    Strings that are the first in their table, but whose lead may go on in another one, come out in blocks instead: ``core``
    is a hash of the bytes that all strings of a block hold, ``keys`` and ``starts`` are the hashes and places of its strings.
    """
    for rows, before, after in by_lead(batches):
        yield from compared_rows(rows, before, after)


def compared_rows(batch: pd.DataFrame, before: bool, after: bool) -> Iterator[pd.DataFrame]:
    lead, ids, place = (batch[c].to_numpy() for c in ("lead", "id", "place"))
    near = np.frombuffer(b"".join(batch["near"]), np.uint8).reshape(len(batch), AROUND).astype(np.uint64) + np.uint64(1)
    at = np.arange(WINDOW)
    half = doubled(near, 1, LENGTH // 2)
    place_key = joined(lead.view(np.uint64)[:, None], at.astype(np.uint64)[None, :])
    keys = joined(doubled(half, LENGTH // 2, LENGTH), place_key)
    left, right = batch["left"].to_numpy()[:, None], batch["right"].to_numpy()[:, None]
    row, offset = np.nonzero((at >= BEFORE - left) & (at + LENGTH <= BEFORE + right))
    keys = keys[row, offset]
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = order[starts_of(np.concatenate(([True], ranked[1:] != ranked[:-1])))] if len(order) else order
    repeats = np.zeros((len(batch), WINDOW + 2), dtype=np.int8)
    later = (ids[row[order]] != ids[row[first]]) | (place[row[order]] != place[row[first]])
    repeats[row[order][later], offset[order][later] + 1] = 1
    turns = np.diff(repeats, axis=1)
    (rows, begin), (_, end) = np.nonzero(turns == 1), np.nonzero(turns == -1)
    origin = place - BEFORE
    yield pd.DataFrame({"id": ids[rows], "first": origin[rows] + begin, "last": origin[rows] + end - 1,
                        "core": pd.array([None] * len(rows), "Int64"), "keys": None, "starts": None})
    border = (before & (lead == lead[0]) | after & (lead == lead[-1]))[row] & (repeats[row, offset + 1] == 0)
    row, offset, keys = row[border], offset[border], keys[border].view(np.int64)
    if len(row):
        block = offset // BLOCK
        begin = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (block[1:] != block[:-1]))))
        row_of, block = row[begin], block[begin]
        common = doubled(half, LENGTH // 2, LENGTH - BLOCK + 1)[row_of, block * BLOCK + BLOCK - 1]
        starts = origin[row] + offset
        yield pd.DataFrame({"id": ids[row_of], "first": starts[begin], "last": starts[begin],
                            "core": pd.array(joined(common, place_key[row_of, block * BLOCK]).view(np.int64), "Int64"),
                            "keys": np.split(keys, begin[1:]), "starts": np.split(starts, begin[1:])})


def earliest_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strings of a task's blocks: the earliest start of each with its ``key``, all later ones without, as they repeat it."""
    for batch in batches:
        sizes = batch["keys"].map(len).to_numpy(dtype=np.int64)
        if not sizes.sum():
            continue
        ids = np.repeat(batch["id"].to_numpy(), sizes)
        keys, starts = np.concatenate(batch["keys"].to_numpy()), np.concatenate(batch["starts"].to_numpy())
        order = np.lexsort((starts, ids, keys))
        ids, keys, starts = ids[order], keys[order], starts[order]
        later = np.concatenate(([False], keys[1:] == keys[:-1]))
        yield pd.DataFrame({"id": ids, "first": starts, "last": starts, "key": pd.arrays.IntegerArray(keys, later)})


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Runs ``first`` to ``last`` of places in ``id`` where a string of ``LENGTH`` bytes starts that also starts earlier."""
    found = saved(texts.mapInPandas(anchor_rows, "lead long, around long, id long, place long"), "anchors")
    order = ["lead", "around", "id", "place"]
    hits = saved(found.repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInPandas(sorted_repeats, "lead long, id long, place long, whole boolean"), "repeated-anchors")
    whole = hits.where("whole").select("id", (F.col("place") - BEFORE).alias("first"), F.col("place").alias("last"))

    open_hits = hits.where("NOT whole").groupBy("id").agg(F.collect_list(F.struct("lead", "place")).alias("hits"))
    around = saved(texts.join(open_hits, "id").select("id", "text", F.col("hits.lead").alias("leads"), F.col("hits.place").alias("places")).mapInPandas(
        surroundings, "lead long, id long, place long, left int, right int, near binary"), "surroundings")
    order = ["lead", "id", "place"]
    runs = saved(around.repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInPandas(compared, "id long, first long, last long, core long, keys array<long>, starts array<long>"), "repeated-strings")
    blocks = runs.where("core IS NOT NULL")
    shared = blocks.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    border = saved(blocks.join(shared, "core", "left_semi").select("id", "keys", "starts").mapInPandas(
        earliest_strings, "id long, first long, last long, key long"), "border-strings")
    start = F.struct("id", "first")
    earliest = border.where("key IS NOT NULL").groupBy("key").agg(F.min(start).alias("start"), F.count("*").alias("n")).where("n > 1")
    across = border.join(earliest, "key").where(start != F.col("start")).select("id", "first", "last")
    for found in (runs.where("core IS NULL"), border.where("key IS NULL"), across):
        whole = whole.union(found.select("id", "first", "last"))
    return whole


def cut_repeats(text: bytes, runs) -> tuple[int, int, str]:
    """Bytes removed, their maximal runs, and the SHA-256 of what is left."""
    change = np.zeros(len(text) + 1, dtype=np.int64)
    for first, last in runs:
        first, last = max(0, first), min(last, len(text) - LENGTH)
        if first <= last:
            change[first] += 1
            change[last + LENGTH] -= 1
    gone = np.cumsum(change[:-1]) > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
    left = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
    return int(gone.sum()), spans, hashlib.sha256(left).hexdigest()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that a string of 100 bytes covers which also starts earlier in the corpus.

    Earlier means in a text with a smaller id, or before it in the same text; strings may overlap and never
    cross texts. Returns one row per input row: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``. A null text counts as empty. Ids are integers; rows that repeat an id
    and its text count as one text, and a null id comes after none: its text is left as it is.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    runs = repeated_starts(texts.where("id IS NOT NULL")).groupBy("id").agg(F.collect_list(F.array("first", "last")).alias("runs"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(found: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(found, runs):
            text = text.encode("utf-8", "replace")
            rows.append((len(text), *cut_repeats(text, own if own is not None else ())))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return texts.join(runs, "id", "left").select(F.col("id").alias(id_col), cut("text", "runs").alias("cut")).select(id_col, "cut.*")
