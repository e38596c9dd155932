"""Exact deduplication with a cuckoo-filter index of live digests.

Digests are dealt to shards by their leading bits. In a shard a cuckoo filter of
short fingerprints answers whether a digest may be live. A hit is verified
against the full digests stored for the filter's bucket, so a shared fingerprint
never merges two texts. The filter takes deletions, and when an insertion finds
no free slot it is rebuilt at twice the size from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved

SLOTS = 4
MAX_KICKS = 64


class CuckooIndex:
    """Live digests and a value for each; ``buckets`` is a power of two."""

    def __init__(self, buckets: int = 4):
        self.resize(buckets)

    def resize(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints: list[list[int]] = [[] for _ in range(buckets)]
        self.keys: list[list[tuple[bytes, object]]] = [[] for _ in range(buckets)]

    def places(self, key: bytes) -> tuple[int, int, int]:
        """The fingerprint and the two buckets where it may lie; each bucket follows from the other and the fingerprint."""
        fingerprint = int.from_bytes(key[-2:], "little") + 1
        first = int.from_bytes(key[-10:-2], "little") & self.mask
        return fingerprint, first, self.other(first, fingerprint)

    def other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 >> 7) & self.mask

    def find(self, key: bytes) -> tuple[int, int] | None:
        """Bucket and slot of a live digest: first by fingerprint, then by the digest stored there."""
        fingerprint, *buckets = self.places(key)
        for bucket in buckets:
            if fingerprint in self.prints[bucket]:
                for slot, (stored, _) in enumerate(self.keys[bucket]):
                    if stored == key:
                        return bucket, slot
        return None

    def get(self, key: bytes):
        at = self.find(key)
        return None if at is None else self.keys[at[0]][at[1]][1]

    def delete(self, key: bytes):
        """Remove a live digest and return its value; None if it is not live."""
        at = self.find(key)
        if at is None:
            return None
        del self.prints[at[0]][at[1]]
        return self.keys[at[0]].pop(at[1])[1]

    def insert(self, key: bytes, value) -> None:
        """Add a digest that is not live."""
        entry = (key, value)
        fingerprint, first, second = self.places(key)
        bucket = first if len(self.prints[first]) < SLOTS else second
        for kick in range(MAX_KICKS):
            if len(self.prints[bucket]) < SLOTS:
                self.prints[bucket].append(fingerprint)
                self.keys[bucket].append(entry)
                return
            slot = kick % SLOTS
            self.prints[bucket][slot], fingerprint = fingerprint, self.prints[bucket][slot]
            self.keys[bucket][slot], entry = entry, self.keys[bucket][slot]
            bucket = self.other(bucket, fingerprint)
        stored = [*self.entries(), entry]
        self.resize(2 * (self.mask + 1))
        for key, value in stored:
            self.insert(key, value)

    def entries(self) -> Iterator[tuple[bytes, object]]:
        for bucket in self.keys:
            yield from bucket


def as_rows(entries: Iterable[tuple[bytes, tuple[int, int]]]) -> pd.DataFrame:
    return pd.DataFrame([(key, *value) for key, value in entries], columns=["digest", "keep_id", "group_size"])


def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One change for the copies met in a batch, so that a text that makes up a third of all rows is few changes."""
    for batch in batches:
        yield batch.groupby("digest", as_index=False).agg(keep_id=("id", "max"), group_size=("id", "size"))


def live_digests(changes: DataFrame, shard_bits: int = 16) -> DataFrame:
    """Play digest changes into the index and return what is live: ``digest``, ``keep_id``, ``group_size``.

    ``changes`` has ``digest`` (binary), ``keep_id`` and ``group_size``, the number of
    rows it stands for; a negative number takes rows away again. Of the rows of a
    digest the largest ``keep_id`` is live: a later, larger one deletes the entry it
    replaces. A digest whose size falls to 0 is deleted. A shard holds
    2^-``shard_bits`` of the distinct digests, and a task has one shard in memory at a time.
    """
    shard = F.conv(F.substring(F.hex("digest"), 1, 4), 16, 10).cast("int")
    dealt = changes.select("digest", "keep_id", "group_size", F.shiftright(shard, 16 - shard_bits).alias("shard"))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        live, at = CuckooIndex(), None
        for batch in batches:
            done = []
            for digest, keep_id, size, number in zip(batch["digest"], batch["keep_id"], batch["group_size"], batch["shard"]):
                if number != at:
                    done += live.entries()
                    live, at = CuckooIndex(), number
                before = live.delete(digest)
                if before is not None:
                    keep_id, size = max(keep_id, before[0]), size + before[1]
                if size:
                    live.insert(digest, (keep_id, size))
            yield as_rows(done)
        yield as_rows(live.entries())

    sorted_shards = dealt.repartition("shard").sortWithinPartitions("shard")
    return sorted_shards.mapInPandas(index, "digest binary, keep_id long, group_size long")


def text_sha256(text_col: str) -> Column:
    """Equal for texts that are identical after lower-casing A-Z; null counts as empty."""
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.sha2(F.translate(F.coalesce(text_col, F.lit("")), capitals, small).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_bits: int = 16,
                     carried: tuple[str, ...] = ()) -> DataFrame:
    """Decide for every row whether its text stays: of equal texts the row with the largest id does.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Ids are integers; rows that repeat an id and a text are
    all kept or all dropped. A null id never stays while a copy has an id, and stays otherwise. Columns
    named in ``carried`` are returned as well, such as a row number that tells repeated rows apart.
    """
    rows = saved(docs.select(F.col(id_col).cast("long").alias("__id"), F.unhex(text_sha256(text_col)).alias("digest"), *carried), "text-digests")
    lowest = F.lit(-(2**63)).cast("long")
    changes = rows.select("digest", F.coalesce("__id", lowest).alias("id")).mapInPandas(
        combined, "digest binary, keep_id long, group_size long")
    live = live_digests(changes, shard_bits)
    keep = F.nullif("keep_id", lowest)
    return rows.join(live, "digest").select(
        F.col("__id").alias(id_col), keep.alias("keep_id"), "group_size",
        F.col("__id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), *carried)
