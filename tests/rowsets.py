"""Order-insensitive comparison of result rows: doubles rounded to 6 places, arrays as tuples."""

from __future__ import annotations

import math
from collections import Counter


def normalise(value):
    """Comparable form of a result value: doubles rounded to 6 places, arrays as tuples."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        r = round(value, 6)
        return 0.0 if r == 0 else r
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tolist"):
        return normalise(value.tolist())
    return value


def as_multiset(rows, columns) -> Counter:
    return Counter(tuple(normalise(r[c]) for c in columns) for r in rows)
