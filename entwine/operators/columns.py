"""Column-level steps of a load: names, defaults, computed columns, logical types,
lifecycle milestones and identifier indexes."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.functions.timecols import ntz_literal

# The value of a default that means "the load time".
LOAD_TIME = object()


def snake_case(name: str) -> str:
    """``BusinessEntityID`` -> ``business_entity_id``; ``AddressLine1`` -> ``address_line_1``."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z])([A-Z])", r"\1_\2", s)
    s = re.sub(r"([A-Za-z])(\d)", r"\1_\2", s)
    return s.replace(" ", "_").lower()


def with_snake_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[snake_case(c) for c in df.columns])


def apply_defaults(df: DataFrame, defaults: Mapping[str, object], now: dt.datetime) -> DataFrame:
    """Add each column the input lacks with its default: a constant, or ``LOAD_TIME`` for ``now``.

    Only absent columns get a default; a column that is present keeps its values,
    explicit NULLs included.
    """
    add = {}
    for col, value in defaults.items():
        if col in df.columns:
            continue
        add[col] = ntz_literal(now) if value is LOAD_TIME else F.lit(value)
    return df.withColumns(add) if add else df


def drop_computed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns the source computes from others."""
    return df.drop(*cols)


def conform_types(df: DataFrame, logical_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to logical types: ``STRING`` writes booleans as ``true``/``false`` and codes
    as digits; ``START_TIMESTAMP``/``END_TIMESTAMP`` make dates midnight timestamps; ``NUMBER``
    keeps the source type."""
    out = df
    for col, kind in logical_types.items():
        if kind == "STRING":
            out = out.withColumn(col, F.col(col).cast("string"))
        elif kind in ("START_TIMESTAMP", "END_TIMESTAMP"):
            out = out.withColumn(col, F.col(col).cast("timestamp_ntz"))
        elif kind != "NUMBER":
            raise ValueError(f"unknown logical type {kind}")
    return out


def lifecycle_timestamps(latest: DataFrame, key: str, starts: Sequence[str], ends: Sequence[str]) -> DataFrame:
    """Unpivot start and end milestones into ``(key, attribute, kind, ts)``, NULLs left out."""
    cells = [F.struct(F.lit(c).alias("attribute"), F.lit("start").alias("kind"), F.col(c).alias("ts")) for c in starts]
    cells += [F.struct(F.lit(c).alias("attribute"), F.lit("end").alias("kind"), F.col(c).alias("ts")) for c in ends]
    long = latest.select(key, F.explode(F.array(*cells)).alias("m"))
    return long.select(key, "m.attribute", "m.kind", "m.ts").where(F.col("ts").isNotNull())


def identifier_index(df: DataFrame, identifier: str, key: str) -> DataFrame:
    """Distinct (identifier, key) pairs with how many keys share the identifier and how many
    identifiers the key has; ``one_to_one`` when both are 1. NULL identifiers are skipped.

    Two grouped counts with map-side combining joined back on their keys: an identifier
    shared by very many keys is counted without being gathered.
    """
    pairs = df.where(F.col(identifier).isNotNull()).select(identifier, key).distinct()
    per_identifier = pairs.groupBy(identifier).agg(F.count("*").alias("keys_per_identifier"))
    per_key = pairs.groupBy(key).agg(F.count("*").alias("identifiers_per_key"))
    out = pairs.join(per_identifier, identifier).join(per_key, key)
    return out.select(
        identifier, key, "keys_per_identifier", "identifiers_per_key",
        ((F.col("keys_per_identifier") == 1) & (F.col("identifiers_per_key") == 1)).alias("one_to_one"),
    )
