"""Deterministic, hash-based pseudo-random values.

Unlike ``rand``, they are independent of partitioning and stable across reruns and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, pmod, size, xxhash64

_DOUBLE_RESOLUTION = 1 << 53


def uniform_from_hash(*cols: Column | str) -> Column:
    """Hash the given columns to a uniform value in [0, 1)."""
    return pmod(xxhash64(*cols), lit(_DOUBLE_RESOLUTION)) / _DOUBLE_RESOLUTION


def uniform_integer(low: Column | int, high: Column | int, sample: Column) -> Column:
    """Map a uniform sample in [0, 1) to an integer from ``low`` to ``high`` inclusive."""
    return low + floor(sample * (high - low + 1))


def uniform_choice(choices: Column, sample: Column) -> Column:
    """Select an array element using a uniform sample in [0, 1)."""
    return get(choices, floor(sample * size(choices)).cast("int"))
