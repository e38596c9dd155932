"""Character-reference decoding as native Spark expressions.

Named references come from the HTML5 table shipped with Python's standard
library (``html.entities.html5``), restricted to the forms that end in ``;``.
The table becomes one map literal that Catalyst folds once per plan; each
document is cut into reference / non-reference segments, references are looked
up (or turned into a code point), and the segments are joined back. Documents
without ``&`` skip all of this.
"""

from __future__ import annotations

import json
from functools import lru_cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

REFERENCE_PATTERN = r"&(?:[A-Za-z][A-Za-z0-9]*+|#[0-9]++|#[xX][0-9A-Fa-f]++);"
# Every character of a text belongs to exactly one match: a reference, a run
# without '&', or a lone '&'.
_SEGMENT_PATTERN = REFERENCE_PATTERN + r"|[^&]++|&"
_REPLACEMENT_CHAR = "�"


@lru_cache(maxsize=1)
def named_reference_json() -> str:
    """JSON object mapping '&name;' to its replacement text."""
    table = {f"&{name}": text for name, text in html5.items() if name.endswith(";")}
    return json.dumps(table, ensure_ascii=True)


def _named_map() -> Column:
    return F.from_json(F.lit(named_reference_json()), "map<string,string>")


def _code_point_text(cp: Column) -> Column:
    """Text of one Unicode code point; U+FFFD for null, zero, surrogate or out of range."""
    valid = cp.isNotNull() & (cp > 0) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    as_utf32 = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    return F.when(valid, as_utf32).otherwise(F.lit(_REPLACEMENT_CHAR))


def _decode_segment(seg: Column, named: Column) -> Column:
    body = F.substring(seg, 3, 1 << 20)  # after '&#'
    digits = F.regexp_replace(body, ";$", "")
    is_hex = seg.startswith("&#x") | seg.startswith("&#X")
    decimal_cp = digits.try_cast("bigint")
    hexadecimal_cp = F.conv(F.substring(digits, 2, 1 << 20), 16, 10).try_cast("bigint")
    numeric = _code_point_text(F.when(is_hex, hexadecimal_cp).otherwise(decimal_cp))
    return (
        F.when(seg.startswith("&#") & seg.endswith(";"), numeric)
        .when(seg.startswith("&") & seg.endswith(";") & (F.length(seg) > 2),
              F.coalesce(F.try_element_at(named, seg), seg))
        .otherwise(seg)
    )


def decode_references(text: Column) -> Column:
    """Decode named (``&eacute;``) and numeric (``&#233;``, ``&#xE9;``) references once.

    ``text`` is read once: a text without ``&`` is a single segment that passes
    through unchanged.
    """
    named = _named_map()
    segments = F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 0)
    return F.array_join(F.transform(segments, lambda s: _decode_segment(s, named)), "")
