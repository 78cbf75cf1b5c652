"""Helpers for building and reshaping DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword name."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def summary_rows(df: DataFrame, summaries: Iterable[list[Column]]) -> DataFrame:
    """Return one row per list of named aggregates, computed in a single pass over `df`."""
    summary_array = array(*(F.struct(*summary) for summary in summaries))
    return df.agg(summary_array.alias("summaries")).select(inline("summaries"))


def column_summaries(
    df: DataFrame, metrics: Callable[[str], list[Column]] = lambda column: []
) -> DataFrame:
    """Return one row per column with its name, row count, null count and any extra `metrics`."""
    row_count = count("*")

    def summarize_column(column: str) -> list[Column]:
        nulls = row_count - count(column)
        counts = alias_columns(
            column_name=lit(column), row_count=row_count, null_count=nulls
        )
        return counts + metrics(column)

    return summary_rows(df, map(summarize_column, df.columns))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, ordering by all columns ascending with nulls last."""
    sort_key = F.struct(
        *(part for name in df.columns for part in (isnull(name), col(name)))
    )
    first_row = min_by(F.struct(*df.columns), sort_key).alias("least")
    return df.groupBy(key).agg(first_row).select("least.*")


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given parsed columns, without parsing them again.

    With a plain filter, the optimizer would inline the parsing expression and evaluate it two or
    more times per row. `explode` acts as an optimization barrier and yields no rows for null.
    """
    for name in columns:
        column = col(name)
        df = df.withColumn(name, explode(when(column.isNotNull(), array(column))))
    return df


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
