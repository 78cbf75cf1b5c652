"""Near-duplicate removal using an inverted index on MinHash signature coordinates.

Each (coordinate, value) pair of a signature identifies a posting list, and the number of lists two
documents share estimates their similarity. A pair that collides in at least T of K lists must
collide within both documents' prefixes, their K - T + 1 shortest lists, so only prefixes are merged
(prefix filtering). A document's T - 1 longest lists, which are dominated by boilerplate, are
skipped, and their collisions are counted directly from the signatures (Li, Lu and Lu, "Efficient
merging and filtering algorithms for approximate string searches", ICDE 2008). Pairs with at least T
collisions are verified on their full shingle sets.
"""

from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, min_by, size, struct, to_json

from wardhouse.llm.linking import BLOCK_ROWS, PostingScheme, cluster_by_similarity
from wardhouse.llm.minhash import MinHash
from wardhouse.llm.tables import attach


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    permutations: int = 96,
    miss_rate: float = 1e-5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per `doc_id` with `n_rows`, `n_shingles`, `component_id` and `kept`.

    Documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    The false negative rate is at most `miss_rate` at the threshold, and far lower for more similar
    pairs. `component_id` is the minimum id in the connected component, and that document is `kept`.

    Texts are never truncated. Texts that are null or have no words match nothing and are kept. Rows
    with a null id are dropped. Rows with the same id count as one document, represented by one of
    their texts. Other columns are ignored. Empty input gives an empty result.
    """
    minhash = MinHash(permutations, shingle_words)
    min_collisions = match_threshold(permutations, threshold, miss_rate)

    def select_prefix(coordinates: Column) -> Column:
        return F.slice(
            coordinates, 1, greatest(size(coordinates) - (min_collisions - 1), lit(0))
        )

    scheme = PostingScheme(
        minhash, lambda signature: signature, select_prefix, min_collisions
    )
    groups = cluster_by_similarity(documents, scheme, threshold, block_rows)
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document per near-duplicate group, with its columns unchanged.

    Rows that share a kept id are deduplicated to one row. Rows with a null id pass through.
    """
    groups = near_duplicate_groups(documents, shingle_words, threshold)
    has_duplicate_id = col("n_rows") > 1
    excluded_ids = groups.filter(~col("kept") | has_duplicate_id).select("doc_id")
    packed = documents.select("doc_id", struct("*").alias("row"))
    deduplicated = attach(packed, excluded_ids, "doc_id", "left_anti")

    kept_duplicate_ids = groups.filter(col("kept") & has_duplicate_id).select("doc_id")
    if not kept_duplicate_ids.isEmpty():
        first_row = min_by("row", to_json("row")).alias("row")
        duplicate_rows = attach(packed, kept_duplicate_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.unionByName(
            duplicate_rows.groupBy("doc_id").agg(first_row)
        )
    return deduplicated.select("row.*")


def match_threshold(permutations: int, similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold with a false negative rate of at most `miss_rate`.

    The rate is evaluated for a pair with the given `similarity`. The result is at least 1.
    """
    binomial_pmf = (
        comb(permutations, k) * similarity**k * (1 - similarity) ** (permutations - k)
        for k in range(permutations)
    )
    return max(sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)), 1)
