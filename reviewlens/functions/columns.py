"""Small Column helpers shared by readers, splits, features and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE_AROUND = r"(?U)^\s+|\s+$"
_DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

UNIT_HASH_RANGE = 1 << 32


def parse_label(col: Column) -> Column:
    """Text label to double without failing: surrounding white space ignored; null unless it is a decimal number."""
    text = F.regexp_replace(col.cast("string"), _WHITE_SPACE_AROUND, "")
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def unit_hash(salt: str, key: Column) -> Column:
    """Integer written by the first 8 hex digits of md5('<salt>:' || key), in [0, 2^32).

    It depends only on the salt and the key, so every split, sample and fold
    built on it is the same on every run and cluster layout.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def vector_arrays(vector: Column) -> tuple[Column, Column]:
    """(indices, values) of the non-zero entries of an ML vector, without densifying.

    The vector is read through its storage struct inside the JVM. Dense vectors
    (type 1) list their positions explicitly; zero entries are dropped either way.
    """
    parts = F.unwrap_udt(vector)
    dense = parts.getField("type") == 1
    values = parts.getField("values")
    indices = F.when(
        dense,
        F.when(F.size(values) > 0, F.sequence(F.lit(0), F.size(values) - 1)).otherwise(F.array().cast("array<int>")),
    ).otherwise(parts.getField("indices"))
    pairs = F.filter(F.arrays_zip(indices.alias("i"), values.alias("v")), lambda z: z.getField("v") != 0.0)
    return (
        F.transform(pairs, lambda z: z.getField("i")).cast("array<int>"),
        F.transform(pairs, lambda z: z.getField("v")).cast("array<double>"),
    )


def submission_line(id_col: Column, prediction: Column) -> Column:
    """``"<id>",<class>``: id quoted with inner quotes doubled, class truncated toward zero."""
    quoted = F.concat(F.lit('"'), F.replace(id_col.cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))
    return F.concat(quoted, F.lit(","), prediction.cast("long").cast("string"))
