"""String comparison, deterministic hashing and distinct-count sketches."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    hll_sketch_agg,
    lit,
    md5,
    translate,
    when,
    xxhash64,
)

HASH_RANGE = 2**32

# 2**14 registers give a standard error of 0.8% and use at most 16 KB.
_SKETCH_BITS = 14


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only, so that matching is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def draw(seed: int | str, column: str) -> Column:
    """Hash the seed and the column's string value to a pseudo-random integer in [0, `HASH_RANGE`).

    Unlike `rand`, the result is deterministic regardless of row order, partitioning or engine.
    """
    digest = md5(concat_ws("", lit(f"{seed}:"), column))
    return conv(digest.substr(1, 8), 16, 10).cast("bigint")


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because `hll_sketch_agg` skips empty strings.
    """
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS)
