"""Column expressions that derive labels and rates from checks."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_if,
    greatest,
    when,
)


def first_matching_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is true, or null if none is."""
    return coalesce(*(when(check, name) for name, check in checks.items()))


def all_matching_checks(checks: Mapping[str, Column]) -> Column:
    """Return an array with the names of all checks that are true, in order."""
    return array_compact(array(*(when(check, name) for name, check in checks.items())))


def name_of_largest(values: Mapping[str, Column]) -> Column:
    """Return the name of the largest value, breaking ties by mapping order."""
    max_value = greatest(*values.values())
    return first_matching_check(
        {name: value == max_value for name, value in values.items()}
    )


def fraction_where(condition: Column) -> Column:
    """Build an aggregate for the fraction of rows in a group where `condition` is true."""
    return count_if(condition) / count("*")
