"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), result), 1)


# Long arrays are worked through in blocks of this many entries.
BLOCK = 256


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The states ``step(state, item)`` after each of ``items``, where the first item meets the state ``first``.

    Spark copies an array to append to it. Results are therefore gathered in
    blocks, so that the time grows almost in proportion to the number of items.
    """

    def append(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), item)))

    def add_block(blocks: Column, at: Column) -> Column:
        before = F.element_at(F.element_at(blocks, -1), -1)
        block = F.aggregate(F.slice(items, at, F.lit(BLOCK)), F.array(before), append, lambda s: F.slice(s, 2, BLOCK))
        return F.concat(blocks, F.array(block))

    blocks = F.aggregate(
        F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)), F.array(F.array(first)), add_block,
        lambda b: F.flatten(F.slice(b, F.lit(2), F.size(b))),
    )
    return F.when(F.size(items) > 0, blocks).otherwise(F.slice(F.array(first), 1, 0))
