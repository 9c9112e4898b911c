"""Status, state and category filters on the fact, and their facet values.

Filters are plain predicates, so Catalyst pushes them below the joins: a
category filter reaches the product side (and turns its left join into an
inner one), a state filter the customer side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import strip_space


def stripped_status(col: str = "status") -> Column:
    """The status without leading or trailing Unicode white space."""
    return strip_space(col)


def status_values(fact: DataFrame) -> DataFrame:
    """Distinct non-null stripped statuses, one column ``status``.

    Case and inner spaces are kept. Sorted in code-point order, these are the
    default status selection.
    """
    return (fact.where(F.col("status").isNotNull())
            .select(stripped_status().alias("status")).distinct())


def _text(col: str) -> Column:
    return F.col(col).cast("string")


def filter_by_status(fact: DataFrame, statuses: Sequence[str] | None = None) -> DataFrame:
    """Keep lines whose stripped status is selected.

    ``None`` (the default) selects every listed status, which is the same as
    keeping lines with a non-null status. An empty list applies no filter and
    keeps NULL-status lines too. The status column is not rewritten.
    """
    if statuses is None:
        return fact.where(F.col("status").isNotNull())
    if len(statuses) == 0:
        return fact
    return fact.where(stripped_status().isin(list(statuses)))


def filter_by_state(fact: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Keep lines whose state equals a selected value exactly, as text.

    No trimming or case folding; an empty or missing selection keeps all.
    """
    if not states:
        return fact
    return fact.where(_text("state").isin(list(states)))


def filter_by_category(fact: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Keep lines whose category equals a selected value exactly, as text."""
    if not categories:
        return fact
    return fact.where(_text("category").isin(list(categories)))


def apply_filters(fact: DataFrame, statuses: Sequence[str] | None = None,
                  states: Sequence[str] | None = None,
                  categories: Sequence[str] | None = None) -> DataFrame:
    """Status, then state, then category filters, as the analyses apply them."""
    return filter_by_category(filter_by_state(filter_by_status(fact, statuses), states), categories)


def cascading_facets(fact: DataFrame, statuses: Sequence[str] | None = None,
                     states: Sequence[str] | None = None) -> DataFrame:
    """``(facet, value)``: states left after the status filter, and categories
    left after the status and state filters."""
    by_status = filter_by_status(fact, statuses)
    state_values = (by_status.where(F.col("state").isNotNull())
                    .select(F.lit("state").alias("facet"), _text("state").alias("value")).distinct())
    category_values = (filter_by_state(by_status, states).where(F.col("category").isNotNull())
                       .select(F.lit("category").alias("facet"), _text("category").alias("value")).distinct())
    return state_values.unionByName(category_values)
