"""Naming an intermediate value inside a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it.

    Spark may copy an expression to every place that names it, also into the body of a function that runs for each
    element of an array. A variable of such a function is never copied, so the value is passed as one.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
