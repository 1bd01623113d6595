"""Hierarchy ids: decode a hex-encoded tree position into a readable path such as ``/1/2/``.

The id is a bit string: each hex byte gives 8 bits and trailing zero bits of the
whole value are dropped. Reading from the left, each token starts with a prefix
that fixes its length and which of its bits carry the value:

    prefix  bits  value bits (1-based within the token)   add
    01       5    3-4                                      0
    100      6    4-5                                      4
    101      7    4-6                                      8
    110     12    4-5, 7, 9-11                            16
    1110    18    5-7, 9-11, 13, 15-17                    80

Each token appends its value, then ``.`` if its last bit is 0, else ``/``. Bits
that match no prefix end decoding and keep the path so far. A token cut off by
the end of the bits is padded with zeros on the right and ends with ``/``. NULL
is the root ``/``. Empty, odd-length or non-hex text raises an error.

The decoder is a single column expression (byte expansion, one anchored regular
expression to split tokens, and an array transform), so it runs inside the scan
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token classes: (prefix, token length in bits, value bit positions, value offset).
TOKEN_CLASSES = (
    ("01", 5, (3, 4), 0),
    ("100", 6, (4, 5), 4),
    ("101", 7, (4, 5, 6), 8),
    ("110", 12, (4, 5, 7, 9, 10, 11), 16),
    ("1110", 18, (5, 6, 7, 9, 10, 11, 13, 15, 16, 17), 80),
)

_FULL = "|".join(f"{p}[01]{{{n - len(p)}}}" for p, n, _, _ in TOKEN_CLASSES)
_CUT = "(?:" + "|".join(p for p, _, _, _ in TOKEN_CLASSES) + ")[01]*$"
# \G anchors each token where the previous one ended, so an unknown prefix stops the split.
TOKEN_PATTERN = rf"\G(?:{_FULL}|{_CUT})"


def hex_to_bits(hex_col: Column) -> Column:
    """Bit string of a hex string, 8 bits per byte (``conv`` per byte keeps leading zeros and
    avoids 64-bit overflow)."""
    n_bytes = F.length(hex_col) / 2
    idx = F.sequence(F.lit(0), (n_bytes - 1).cast("int"))
    return F.array_join(
        F.transform(idx, lambda i: F.lpad(F.conv(F.substring(hex_col, i * 2 + 1, 2), 16, 2), 8, "0")), ""
    )


def _token_value(tok: Column) -> Column:
    """Value and separator text of one token."""
    branch = None
    for prefix, length, positions, add in TOKEN_CLASSES:
        padded = F.rpad(tok, length, "0")
        bits = F.concat(*[F.substring(padded, p, 1) for p in positions])
        value = (F.conv(bits, 2, 10).cast("int") + F.lit(add)).cast("string")
        sep = F.when(F.length(tok) < length, F.lit("/")).when(
            F.substring(tok, length, 1) == "0", F.lit(".")).otherwise(F.lit("/"))
        text = F.concat(value, sep)
        cond = tok.startswith(prefix)
        branch = F.when(cond, text) if branch is None else branch.when(cond, text)
    return branch


def decode_hierarchy(hex_col: Column) -> Column:
    """Path text of a hex hierarchy id column (NULL gives the root ``/``)."""
    valid = hex_col.rlike(r"^([0-9A-Fa-f]{2})+$")
    bits = F.regexp_replace(hex_to_bits(hex_col), "0+$", "")
    tokens = F.regexp_extract_all(bits, F.lit(TOKEN_PATTERN), 0)
    path = F.concat(F.lit("/"), F.array_join(F.transform(tokens, _token_value), ""))
    return (
        F.when(hex_col.isNull(), F.lit("/"))
        .when(~valid, F.raise_error(F.concat(F.lit("invalid hierarchy id: '"), hex_col, F.lit("'"))))
        .otherwise(path)
    )
