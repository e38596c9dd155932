"""Finding benchmark passages in training text, and taking them out.

Every run of ten words of a benchmark item is a window. The hashes of all windows
are broadcast as a sorted table, and each task scans the words of its texts
against it. A hit is verified word for word. A benchmark is held in parts of
bounded size; a larger one takes more scans, not more memory.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.near_dedup import mixed, word_hashes
from reviewlens.llm.tables import saved, without

WINDOW = 10
#: Bytes of benchmark text that a task holds at once, with about four times as much for its windows.
PART_BYTES = 1 << 24
#: ASCII letters and digits and all characters beyond ASCII, in UTF-8 with A-Z lower-cased.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_COMMON = (1 << 20) - 1
FOUND = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words from the hashes of the words."""
    found = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for i in range(size):
        found = found * _STEP + hashes[i:i + len(found)]
    return mixed(found)


class Windows:
    """The distinct windows of some items: by window length their sorted hashes, texts, and the items that hold them."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.ids = [item for item, _ in items]
        self.texts: list[bytes] = []
        drawn: dict[int, list[np.ndarray]] = {}
        for number, (_, text) in enumerate(items):
            words = WORD.findall(lowered(text))
            self.texts.append(b" ".join(words))
            if not words:
                continue
            size = min(window, len(words))
            hashes = window_hashes(hashed(words), size)
            ends = np.cumsum([len(word) + 1 for word in words]) - 1
            begins = np.concatenate(([0], ends[:-1] + 1))
            places = np.stack((np.full(len(hashes), number), begins[:len(hashes)], ends[size - 1:]), axis=1)
            drawn.setdefault(size, []).append(np.column_stack((hashes.view(np.int64), places)))
        self.tables = {size: self.distinct(np.concatenate(rows)) for size, rows in drawn.items()}

    def distinct(self, rows: np.ndarray):
        """Sorted hashes, a filter of their last bits, the first place of each window, and where its items begin in the last array."""
        rows = rows[np.argsort(rows[:, 0].view(np.uint64), kind="stable")]
        kinds: list[int] = []
        holders: list[list[int]] = []
        begin = 0
        for i, (value, item, *_) in enumerate(rows.tolist()):
            if not kinds or value != rows[kinds[begin], 0]:
                begin = len(kinds)
            same = next((k for k in range(begin, len(kinds)) if self.text(rows[kinds[k]]) == self.text(rows[i])), None)
            if same is None:
                kinds.append(i)
                holders.append([item])
            elif holders[same][-1] != item:
                holders[same].append(item)
        hashes = rows[kinds, 0].copy().view(np.uint64)
        common = np.zeros(_COMMON + 1, dtype=bool)
        common[(hashes & np.uint64(_COMMON)).astype(np.int64)] = True
        first = np.cumsum([0, *map(len, holders)])
        return hashes, common, rows[kinds, 1:].copy(), first, np.concatenate(holders).astype(np.int32)

    def text(self, row: np.ndarray) -> bytes:
        item, begin, end = row[-3:].tolist()
        return self.texts[item][begin:end]

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie in a window that stands among ``words``, and the items that hold these windows."""
        hit, items = np.zeros(len(words) + 1, dtype=np.int64), set()
        own = hashed(words)
        for size, (hashes, common, places, first, holders) in self.tables.items():
            found = window_hashes(own, size)
            maybe = np.flatnonzero(common[(found & np.uint64(_COMMON)).astype(np.int64)])
            at = np.searchsorted(hashes, found[maybe])
            equal = hashes[np.minimum(at, len(hashes) - 1)] == found[maybe]
            kinds = set()
            for place, kind in zip(maybe[equal].tolist(), at[equal].tolist()):
                text = b" ".join(words[place:place + size])
                while kind < len(hashes) and hashes[kind] == found[place]:
                    if self.text(places[kind]) == text:
                        hit[place] += 1
                        hit[place + size] -= 1
                        kinds.add(kind)
                        break
                    kind += 1
            for kind in kinds:
                items.update(holders[first[kind]:first[kind + 1]].tolist())
        return np.cumsum(hit[:-1]) > 0, items


def runs_of(hit: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each run of true values."""
    turns = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False]))))
    return [(int(a), int(b) - 1) for a, b in zip(turns[::2], turns[1::2])]


def benchmark_parts(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """The items in parts of about ``part_bytes`` of text."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    if parts == 1:
        return [items]
    dealt = saved(items.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(parts))), "benchmark-parts")
    return [dealt.where(F.col("part") == part).select("item", "text") for part in range(parts)]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Find the windows of benchmark items in every whole text.

    An item of fewer than ``window`` words is one window; one without words has none. Adds ``n_words``,
    ``spans`` (``first`` and ``last`` word of each stretch that windows cover, words from 0) and ``items``, the
    distinct ids of items with a window in the text, sorted. Only A-Z are lower-cased. A null text has no words;
    windows of an item without an id count, but name no item. Columns of these names are replaced.
    Parts hold whole items, so the longest item must fit into memory.
    """
    kept = without(docs, ["n_words", "spans", "items", "__found"])
    found = docs.select(*kept, F.lit(None).cast("struct<n_words: long, spans: array<struct<first: int, last: int>>, items: array<string>>").alias("__found"))
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    for number, part in enumerate(benchmark_parts(items, part_bytes)):
        if number:
            found = saved(found, "benchmark-passages")
        known = context.broadcast(Windows([tuple(row) for row in part.collect()], window))
        found = found.select(*kept, scan(known)(F.col(text_col), "__found.spans", "__found.items").alias("__found"))
    return found.select(*kept, "__found.*")


def scan(known):
    """A function of texts and what earlier parts have found in them."""

    @F.pandas_udf(FOUND)
    def look(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        windows, rows = known.value, []
        for text, before, named in zip(texts, spans, items):
            words = WORD.findall(lowered(text))
            hit, own = windows.find(words)
            for span in before if before is not None else ():
                hit[span["first"]:span["last"] + 1] = True
            ids = {windows.ids[i] for i in own} - {None} | set(named if named is not None else ())
            rows.append((len(words), [{"first": a, "last": b} for a, b in runs_of(hit)], sorted(ids)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return look


def without_passages(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the found stretches out of the texts, from their first word's start to their last word's end.

    To drop whole documents instead, keep the rows where ``spans`` is empty.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        left = []
        for text, gone in zip(texts, spans):
            if text is not None and len(gone):
                own, places, at, kept = text.encode("utf-8", "replace"), [m.span() for m in WORD.finditer(lowered(text))], 0, []
                for span in gone:
                    kept.append(own[at:places[span["first"]][0]])
                    at = places[span["last"]][1]
                text = b"".join((*kept, own[at:])).decode("utf-8")
            left.append(text)
        return pd.Series(left, dtype=object)

    return found.withColumn(text_col, cut(F.col(text_col), F.col("spans")))


def n_hit(spans: Column) -> Column:
    """How many words the stretches hold."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"] + 1)
