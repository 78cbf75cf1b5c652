"""Helpers for building small corpora, and pure Python reference versions of the operators."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardhouse.operators.frames import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LONG_TEXT = " ".join(f"w{i * i % 70_001}" for i in range(150_000))
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Éclair éclair\u00a0İ \U0001f600",
    "nul\x00 nul \x00",
    "x" * 5_000,
    "a b a b a b a b a b",
    LONG_TEXT,
)
# Column names that the operators use internally, and names that need careful handling or quoting.
CONFLICTING_COLUMNS = (
    "row",
    "found",
    "count",
    "number",
    "draw",
    "name",
    "keys",
    "n_rows",
    "a.b",
    "a space",
)


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text, lang, source) DataFrame. Missing trailing fields are null."""
    return create_small_df(
        spark, ((*record, None, None)[:4] for record in records), DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def random_words(seed: object, length: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"word{rng.randrange(vocabulary)}" for _ in range(length)]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = tokenize(text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right))


def brute_force_components(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, int]:
    """Map each id to the lowest id in its connected component.

    Compares every pair that shares a shingle and links those with Jaccard similarity >= 0.8.
    """
    shingle_sets = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    groups = set(map(tuple, inverted_index.values()))
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        if components[a] != components[b] and jaccard(
            shingle_sets[a], shingle_sets[b]
        ) >= Fraction(4, 5):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return components
