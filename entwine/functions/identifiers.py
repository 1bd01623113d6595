"""Identifier expressions: derived account numbers and rerun-stable row GUIDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def account_number(key: Column, prefix: str = "AW", width: int = 8) -> Column:
    """``prefix`` plus the key zero-padded to ``width``; longer keys are cut to ``width``
    characters (so they can collide)."""
    return F.concat(F.lit(prefix), F.lpad(key.cast("string"), width, "0"))


def stable_guid(key: Column, namespace: str = "entwine") -> Column:
    """A lower-case 8-4-4-4-12 hex identifier derived from ``key``: the same key always gets
    the same value, in every run and on every executor. It is a name-based (SHA-256) id
    laid out as a version-8 UUID; distinct keys collide only with negligible probability."""
    h = F.sha2(F.concat(F.lit(namespace + ":"), key.cast("string")), 256)
    variant = F.lower(F.hex((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("8"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def assign_guid(df: DataFrame, col: str, key: str | list[str]) -> DataFrame:
    """Give each row a GUID derived from ``key``, the same for the same key in every run.

    Derived rather than random on purpose: a task rerun after a lost executor recomputes
    exactly the same identifiers.
    """
    keys = [key] if isinstance(key, str) else list(key)
    basis = F.col(keys[0]) if len(keys) == 1 else F.to_json(F.struct(*keys))
    return df.withColumn(col, stable_guid(basis))
