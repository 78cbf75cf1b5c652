"""Substring joins, implemented as an equi-join to avoid a nested loop join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    contains,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    substring,
    transform,
)

_ANCHOR_LENGTH = 4


def join_on_substring(
    texts: DataFrame, text_column: str, substrings: DataFrame, substring_column: str
) -> DataFrame:
    """Inner join `texts` to `substrings` where `text_column` contains `substring_column`.

    A substring is only checked against texts that contain its first few characters. Matching is
    literal, an empty substring matches every text, and null matches nothing.
    """
    ngrams = regexp_extract_all(
        text_column, lit(rf"(?s)(?=(.{{0,{_ANCHOR_LENGTH}}}))"), 1
    )
    prefixes = transform(
        ngrams,
        lambda ngram: array(*(ngram.substr(1, n) for n in range(_ANCHOR_LENGTH + 1))),
    )
    keyed_texts = texts.withColumn(
        "_anchor", explode(array_distinct(flatten(prefixes)))
    )
    keyed_substrings = substrings.withColumn(
        "_anchor", substring(substring_column, 1, _ANCHOR_LENGTH)
    )
    return (
        keyed_texts.join(keyed_substrings, "_anchor")
        .filter(contains(text_column, substring_column))
        .drop("_anchor")
    )
