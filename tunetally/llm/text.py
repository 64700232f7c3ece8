"""Column expressions over texts."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    contains,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """The runs of characters other than ASCII white space.

    Splitting at a single character is much faster than matching `WORD`, so only texts with other
    white space than spaces and line feeds meet a regular expression.
    """
    has_other = reduce(or_, (contains(text, lit(space)) for space in "\t\v\f\r"))
    spaced = when(has_other, regexp_replace(text, r"[\x09-\x0D]", " "))
    spaced = spaced.otherwise(replace(text, lit("\n"), lit(" ")))
    return array_remove(split(spaced, " "), "")


def word_count(text: Column | str) -> Column:
    """The number of words; 0 for a null text."""
    return coalesce(array_size(words(text)), lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once per row.

    An expression that is named inside a lambda is otherwise computed again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
