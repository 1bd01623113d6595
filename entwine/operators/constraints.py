"""Table rules as jobs: required columns, text lengths and value rules.

A value rule fails only when its test is FALSE; a NULL operand passes, as a table
CHECK does. Rules are plain ``Column`` predicates, so any number of them is
evaluated in one pass over the table: ``find_violations`` emits one row per row
and failed rule without a shuffle, ``count_violations`` folds every rule into a
single global aggregate of counts (combined map-side).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named rule: ``kind`` is ``check``, ``not_null``, ``text_fit`` or ``type_fit``.

    ``test`` is SQL text or a Column. For ``check`` it is the predicate a row must
    not make FALSE; for ``not_null`` the column name; for ``text_fit`` the column
    name with ``limit`` its maximum length in characters; for ``type_fit`` the
    column name with ``limit`` the declared type (such as ``decimal(8,2)``), which
    each non-NULL value must convert to without loss of range.
    """

    name: str
    kind: str
    test: object
    limit: int | str | None = None

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.name}"

    def violated(self) -> Column:
        if self.kind == "check":
            pred = self.test if isinstance(self.test, Column) else F.expr(self.test)
            return ~F.coalesce(pred, F.lit(True))
        if self.kind == "not_null":
            return F.col(self.test).isNull()
        if self.kind == "text_fit":
            return F.coalesce(F.char_length(F.col(self.test)) > F.lit(self.limit), F.lit(False))
        if self.kind == "type_fit":
            value = F.col(self.test)
            return value.isNotNull() & value.try_cast(self.limit).isNull()
        raise ValueError(f"unknown rule kind {self.kind}")


def check(name: str, test) -> Rule:
    return Rule(name, "check", test)


def not_null(*cols: str) -> list[Rule]:
    return [Rule(c, "not_null", c) for c in cols]


def text_fit(limits: dict[str, int]) -> list[Rule]:
    return [Rule(c, "text_fit", c, n) for c, n in limits.items()]


def type_fit(types: dict[str, str]) -> list[Rule]:
    """Values that do not fit their declared type: text that does not parse, numbers that
    overflow the declared precision."""
    return [Rule(c, "type_fit", c, t) for c, t in types.items()]


def lower_bound(col: str, bound, strict: bool) -> Rule:
    op = ">" if strict else ">="
    return check(col, f"{col} {op} {bound}")


def in_range(col: str, lo, hi) -> Rule:
    return check(col, f"{col} BETWEEN {lo} AND {hi}")


def in_domain(col: str, values: Sequence[str], ignore_case: bool = True) -> Rule:
    """Member of a code list; codes compare without trailing blanks and, by default, case."""
    expr = f"upper(rtrim({col}))" if ignore_case else f"rtrim({col})"
    vals = ", ".join(f"'{v.upper() if ignore_case else v}'" for v in values)
    return check(col, f"{expr} IN ({vals})")


def date_order(start: str, end: str, strict: bool = False, name: str | None = None) -> Rule:
    op = ">" if strict else ">="
    return check(name or end, f"{end} {op} {start}")


def find_violations(df: DataFrame, keep: Iterable[str], rules: Sequence[Rule], label: str = "rule",
                    full_label: bool = False) -> DataFrame:
    """One row per input row and failed rule: the ``keep`` columns plus the rule's name."""
    names = [r.label if full_label else r.name for r in rules]
    failed = F.filter(
        F.array(*[F.when(r.violated(), F.lit(n)) for r, n in zip(rules, names)]),
        lambda x: x.isNotNull(),
    )
    keep = list(keep)
    return df.select(*keep, F.explode(failed).alias(label))


def mark_violations(df: DataFrame, rules: Sequence[Rule], column: str = "broken_rules") -> DataFrame:
    """Every row with the labels of the rules it breaks; an empty list marks a valid row."""
    labels = [F.when(r.violated(), F.lit(r.label)) for r in rules]
    return df.withColumn(column, F.array_compact(F.array(*labels)) if labels else F.array().cast("array<string>"))


def count_violations(df: DataFrame, rules: Sequence[Rule], with_rows: bool = False) -> DataFrame:
    """``(rule, violations)`` for every rule, zero counts included, in one aggregate.

    With ``with_rows`` a ``rows`` column carries the table's row count from the same pass.
    """
    if not rules:
        schema = "rule string, violations bigint" + (", rows bigint" if with_rows else "")
        if with_rows:
            return df.agg(F.count("*").alias("rows")).select(
                F.lit(None).cast("string").alias("rule"), F.lit(None).cast("bigint").alias("violations"), "rows")
        return df.sparkSession.createDataFrame([], schema)
    counts = df.agg(*[F.count_if(r.violated()).alias(f"c{i}") for i, r in enumerate(rules)],
                    F.count("*").alias("__rows"))
    pairs = F.array(*[F.struct(F.lit(r.label).alias("rule"), F.col(f"c{i}").alias("violations"))
                      for i, r in enumerate(rules)])
    out = counts.select(F.explode(pairs).alias("p"), "__rows")
    return out.select("p.rule", "p.violations", *([F.col("__rows").alias("rows")] if with_rows else []))


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values of ``cols`` held by two or more rows (NULLs ignored), with the row count.

    A grouped count with map-side combining: a value repeated on many rows is
    reduced to one partial count per task before the shuffle.
    """
    nn = df
    for c in cols:
        nn = nn.where(F.col(c).isNotNull())
    return nn.groupBy(*cols).agg(F.count("*").alias("rows")).where("rows > 1")
