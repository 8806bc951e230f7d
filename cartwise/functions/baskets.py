"""Column expressions over basket arrays.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and need no Python workers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_nulls(basket: Column) -> Column:
    """The basket with null elements removed; a null basket stays null."""
    return F.filter(basket, lambda x: x.isNotNull())


def without_items(basket: Column, items: Iterable[str]) -> Column:
    """The basket with every element equal to one of ``items`` removed, order kept."""
    items = list(items)
    if not items:
        return basket
    banned = F.array(*[F.lit(i) for i in items])
    return F.filter(basket, lambda x: ~F.coalesce(F.array_contains(banned, x), F.lit(False)))


def first_occurrences(basket: Column) -> Column:
    """Each element once, at its first position; a null element counts as one value."""
    return F.array_distinct(basket)


def clean_basket(basket: Column, exclude: Iterable[str] = ()) -> Column:
    """Nulls removed, excluded items removed, then first occurrences kept in order."""
    return first_occurrences(without_items(without_nulls(basket), exclude))


def has_items(basket: Column) -> Column:
    """True when the basket is non-null and holds at least one element."""
    return basket.isNotNull() & (F.size(basket) > 0)


def contains_item(basket: Column, item: Column) -> Column:
    """Null-safe membership: never null, false for a null basket."""
    return F.coalesce(F.exists(basket, lambda x: x.eqNullSafe(item)), F.lit(False))


def as_clean_cart(cart: Column) -> Column:
    """A request cart as a set: nulls and repeats removed, a null cart empty."""
    return F.coalesce(first_occurrences(without_nulls(cart)), F.array().cast("array<string>"))
