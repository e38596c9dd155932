"""Fill-in-the-middle training text from a store of seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of
characters before it. Taking a stretch of a text unpacks only the frames that a
cut goes through; all others are passed on as they are. The result is again a
list of frames in the order of the training text, so a store is compressed once
and can be cut anew for every epoch.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import without

FRAME_CHARS = 1 << 16
#: What stands before the first part of a text, its last part, and the part to fill in.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@lru_cache(maxsize=1)
def codec():
    """The compressor and decompressor of a Python worker."""
    import zstandard

    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def packed(text: str) -> bytes:
    return codec()[0].compress(text.encode("utf-8", "replace"))


def unpacked(frame: bytes) -> str:
    return codec()[1].decompress(frame).decode("utf-8")


def framed(text: str, size: int = FRAME_CHARS) -> tuple[list[int], list[bytes]]:
    """For each frame of a text the number of characters before it, with the text's length at the end; and the frames."""
    begins = list(range(0, len(text), size))
    return [*begins, len(text)], [packed(text[at:at + size]) for at in begins]


def stretch(before: list[int], frames: list[bytes], first: int, last: int) -> Iterator[bytes]:
    """Frames of the characters from ``first`` to before ``last``."""
    at = max(0, bisect_right(before, first) - 1)
    while at < len(frames) and before[at] < last:
        begin, end = before[at], before[at + 1]
        if first <= begin and end <= last:
            yield frames[at]
        else:
            yield packed(unpacked(frames[at])[max(0, first - begin):last - begin])
        at += 1


def arranged(before: list[int], frames: list[bytes], form: str, low: int, high: int) -> list[bytes]:
    """The frames of a training text whose middle lies between the characters ``low`` and ``high``."""
    if form == PLAIN:
        return list(frames)
    parts = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, before[-1])}
    order = [SUFFIX, PREFIX, MIDDLE] if form == SUFFIX_FIRST else [PREFIX, SUFFIX, MIDDLE]
    return [frame for mark in order for frame in (packed(mark), *stretch(before, frames, *parts[mark]))]


def restored(output: str, form: str) -> str:
    """The text that a training text was made from. No part of it holds a mark."""
    if form == PLAIN:
        return output
    order = [SUFFIX, PREFIX, MIDDLE] if form == SUFFIX_FIRST else [PREFIX, SUFFIX, MIDDLE]
    parts, rest = {}, output.removeprefix(order[0])
    for mark, following in zip(order, order[1:]):
        parts[mark], _, rest = rest.partition(following)
    parts[order[-1]] = rest
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def text_store(docs: DataFrame, text_col: str = "text", frame_chars: int = FRAME_CHARS) -> DataFrame:
    """Replace the text by its frames: ``n`` (characters), ``marked`` (it holds a mark), ``before`` and ``frames``.

    A null text counts as empty and has no frame. Columns of these names are replaced.
    """

    @F.pandas_udf("before array<long>, frames array<binary>")
    def store(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([framed(text, frame_chars) for text in texts], columns=["before", "frames"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [c for c in without(docs, ["n", "marked", "before", "frames"]) if c != f"`{text_col}`"]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    return docs.select(*kept, F.length(text).cast("long").alias("n"), marked.alias("marked"), store(text).alias("__store")).select(
        *kept, "n", "marked", "__store.*")


def draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that follow from a document's id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(store: DataFrame, id_col: str = "doc_id", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Cut every stored text at two random places and move its middle to the end.

    Adds ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``, the frames of the training text,
    in place of the stored ones. An empty text, one that holds a mark, and ``plain_percent`` of the others stay plain; of the
    rest ``suffix_first_percent`` begin with the suffix. Cuts follow from the id and ``seed``, so reruns agree and rows
    with one id, or none, draw alike. Columns of these names are replaced.
    """

    @F.pandas_udf("array<binary>")
    def arrange(before: pd.Series, frames: pd.Series, form: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        return pd.Series([arranged(list(b), list(f), *rest) for b, f, *rest in zip(before, frames, form, low, high)], dtype=object)

    one, other, plain, order = draws(id_col, seed)
    cuts = [one % (F.col("n") + 1), other % (F.col("n") + 1)]
    form = F.when((F.col("n") == 0) | F.col("marked") | (plain % 100 >= 100 - plain_percent), PLAIN).when(
        order % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    kept = without(store, ["form", "prefix_chars", "middle_chars", "output", "marked", "before", "frames"])
    drawn = store.select(*kept, "before", "frames", form.alias("__form"), F.least(*cuts).alias("__low"), F.greatest(*cuts).alias("__high"))
    cut = F.col("__form") != PLAIN
    return drawn.select(
        *kept, F.col("__form").alias("form"), F.when(cut, F.col("__low")).alias("prefix_chars"),
        F.when(cut, F.col("__high") - F.col("__low")).alias("middle_chars"),
        arrange("before", "frames", "__form", "__low", "__high").alias("output"))


def output_text(output: Column) -> Column:
    """The training text itself, from its frames."""

    @F.pandas_udf("string")
    def read(outputs: pd.Series) -> pd.Series:
        return pd.Series(["".join(map(unpacked, frames)) for frames in outputs], dtype=object)

    return read(output)


def with_digests(filled: DataFrame) -> DataFrame:
    """Replace ``output`` by the SHA-256 of the training text and of the text restored from it."""

    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def digests(outputs: pd.Series, forms: pd.Series) -> pd.DataFrame:
        rows = []
        for frames, form in zip(outputs, forms):
            digest, texts = hashlib.sha256(), []
            for frame in frames:
                texts.append(unpacked(frame))
                digest.update(texts[-1].encode())
            rows.append((digest.hexdigest(), hashlib.sha256(restored("".join(texts), form).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["output_sha256", "restored_sha256"])

    kept = without(filled, ["output", "output_sha256", "restored_sha256"])
    return filled.select(*kept, digests("output", "form").alias("__digests")).select(*kept, "__digests.*")
