"""Building blocks for operators that are written in SQL functions alone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, sequence, transform, when

# The commonest function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at this are from or an not have",
    "de": "der die das und in den von zu mit ist des sich nicht auf für dem ein eine als im",
    "fr": "de la le et les des en un une du est que qui dans pour par sur au avec pas",
    "es": "de la que el en y a los se del las un por con no una su para es al lo",
}
ALL_STOP_WORDS = sorted(
    {word for words in STOP_WORDS.values() for word in words.split()}
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A named column won't do: the optimiser may copy its definition into a filter, or into a lambda
    that runs for every word.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indexes(count: Column) -> Column:
    """0 to ``count - 1``; none if ``count`` isn't positive, where ``sequence`` would count down."""
    none = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(none)


def total(
    values: Column, of: Callable[[Column], Column] = lambda value: value
) -> Column:
    """The sum of ``of`` over an array, as a long."""
    return aggregate(values, lit(0).cast("long"), lambda sum_, value: sum_ + of(value))
