"""Packing token pieces into training sequences of a fixed length by minimum bin slack.

Texts are cut into pieces where the tokens are counted. Only piece lengths take
part in packing: pieces are dealt into groups of bounded size, and a group is
packed from its counts per length. For one sequence, the longest piece left is
set, and a subset-sum over the other lengths, held as the bits of one integer,
finds the combination that fills it best. That combination is removed, as often
as its lengths last.
"""

from __future__ import annotations

import base64
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved, without

#: How the vocabulary's published pre-tokenizer splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{10000,}")
END_OF_TEXT = "<|endoftext|>"
SEPARATOR_ID = 0
PIECES_PER_GROUP = 200_000


@lru_cache(maxsize=2)
def byte_tokenizer(rank_file: str):
    """The byte-level BPE tokenizer of a rank file; one for each Python worker."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(tokenizer, text: str) -> list[int]:
    """The ids of a text, special strings included. Long runs of white space are encoded apart from the rest.

    The pattern looks ahead of every run of white space and gives up on very long ones. It would end such a run before
    its last character if text follows, so the run up to there is a piece of its own.
    """
    ids, begin = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += tokenizer.encode(text[begin:run.start()], allowed_special="all")
        ids += tokenizer._core_bpe.encode_single_piece(text[run.start():end].encode())
        begin = end
    return ids + tokenizer.encode(text[begin:], allowed_special="all")


def cut(ids: np.ndarray, size: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document: all of ``size`` but for the first, which takes the rest."""
    first = len(ids) % size or size
    starts = [0, *range(first, len(ids), size)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], len(ids)])]


def fullest(lengths: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[int, int]]:
    """``(length, how many)`` of the available pieces whose sum comes nearest to ``room`` without passing it.

    ``lengths`` fall. Bit ``s`` of ``reach`` tells whether some combination sums to ``s``.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length, count in zip(lengths.tolist(), counts.tolist()):
        left, many = min(count, room // length), 1
        while left > 0 and not reach >> room & 1:
            many = min(many, left)
            steps.append((length, many, reach))
            reach |= reach << (length * many) & mask
            left -= many
            many *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + many
            total -= length * many
    return list(chosen.items())


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each piece; sequences are numbered from 0."""
    by_length = np.argsort(-lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    begins = np.concatenate(([0], np.cumsum(counts[::-1])))[:-1][::-1].copy()  # next unused place of a length in by_length
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made, longest = 0, capacity
    while True:
        while longest > 0 and not counts[longest]:
            longest -= 1
        if not longest:
            return sequence, offset
        room = capacity - longest
        counts[longest] -= 1
        fitting = np.flatnonzero(counts[1:room + 1])[::-1] + 1
        pattern = dict(fullest(fitting, counts[fitting], room)) if len(fitting) else {}
        counts[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(int(counts[length]) // many for length, many in pattern.items())
        place = 0
        for length, many in pattern.items():
            for _ in range(many):
                taken = by_length[begins[length]:begins[length] + times]
                sequence[taken], offset[taken] = np.arange(made, made + times), place
                begins[length] += times
                place += length
            counts[length] -= many * times
        made += times


def token_pieces(docs: DataFrame, rank_file: str, size: int = 2048, text_col: str = "text") -> DataFrame:
    """Cut every text into token pieces of at most ``size``: one row per piece, beside the columns of ``docs``.

    A document is the ids of its text and then id 0. Adds ``piece`` (from 0),
    ``start`` (ids before it), ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers).
    """

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(texts: pd.Series) -> pd.Series:
        tokenizer = byte_tokenizer(rank_file)
        found = []
        for text in texts:
            ids = np.array([*token_ids(tokenizer, text or ""), SEPARATOR_ID], dtype="<u4")
            found.append([{"piece": i, "start": a, "length": n, "ids_crc32": zlib.crc32(ids[a:a + n])}
                          for i, (a, n) in enumerate(cut(ids, size))])
        return pd.Series(found)

    kept = without(docs, ["piece", "start", "length", "ids_crc32"])
    return docs.select(*kept, F.explode(pieces(F.col(text_col))).alias("__piece")).select(*kept, "__piece.*")


def best_fit_packing(docs: DataFrame, rank_file: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text",
                     pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Pack all texts into as few sequences of at most ``size`` tokens as the pieces allow.

    Returns one row per piece: ``id_col``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (places in a sequence have no
    gaps). Only texts above ``size`` tokens are cut. A null or empty text is one
    piece that holds the separator alone. Repeated rows are packed each; a null
    id is kept. No rows give no sequences.
    Each group of about ``pieces_per_group`` pieces leaves at most its last
    sequences partly empty.
    """
    cut_up = token_pieces(docs.select(F.col(id_col), F.col(text_col)), rank_file, size, text_col).drop(text_col)
    rows = saved(cut_up.withColumn("__deal", F.xxhash64("ids_crc32", id_col, "piece")), "token-pieces")
    groups = -(-rows.count() // pieces_per_group) or 1

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(group["length"].to_numpy(), size)
        return group.drop(columns=["__group"]).assign(sequence_id=sequence * groups + group["__group"].iloc[0], offset=offset)

    out = rows.drop("__deal").schema.add("sequence_id", "long").add("offset", "long")
    return (rows.withColumn("__group", F.pmod("__deal", F.lit(groups))).drop("__deal")
            .groupBy("__group").applyInPandas(pack_group, out))
