"""MinHash document fingerprints and near-duplicate clustering with LSH banding."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from wardhouse.llm.arrays import make_text_udf
from wardhouse.llm.linking import BLOCK_ROWS, PostingScheme, cluster_by_similarity
from wardhouse.llm.minhash import MinHash

# With 24 bands of 5 rows, the false negative rate at similarity 0.8 is about 1 in 14,000.
DEFAULT_MINHASH = MinHash(permutations=120, shingle_words=5)
_VALUE_BYTES = 4


def fingerprint(text: Column | str, minhash: MinHash = DEFAULT_MINHASH) -> Column:
    """Return the full text's MinHash signature as binary, each value XOR-folded to four bytes.

    Equal texts have equal fingerprints. Null texts and texts with no words get the fingerprint of
    the empty string.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        signatures = minhash.signatures(minhash.sets(texts))
        folded = (signatures ^ (signatures >> 32)).astype(np.dtype(f">u{_VALUE_BYTES}"))
        return pa.array([row.tobytes() for row in folded], pa.binary())

    return make_text_udf(compute_fingerprints, "binary")(text)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two fingerprint columns."""
    starts = sequence(lit(1), length(left), lit(_VALUE_BYTES))

    def values_match(start: Column) -> Column:
        return substring(left, start, _VALUE_BYTES) == substring(
            right, start, _VALUE_BYTES
        )

    return array_size(F.filter(starts, values_match)) / array_size(starts)


def cluster_by_fingerprint(
    documents: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    band_rows: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per `doc_id` with `class_id`, the smallest id in its connected component.

    Signatures are split into bands of `band_rows` values, which serve as join keys. Documents that
    share a band are linked if the Jaccard similarity of their full shingle sets is at least
    `threshold`.

    A text that is null or has no words forms a singleton cluster. Rows with a null id are dropped,
    rows with the same id are treated as one document, and other columns are ignored. Empty input
    gives an empty result.
    """
    if band_rows < 1 or minhash.permutations % band_rows:
        raise ValueError("The bands must divide the signature evenly")

    def hash_bands(signature: Column) -> Column:
        starts = range(1, minhash.permutations + 1, band_rows)
        return array(
            *(xxhash64(F.slice(signature, start, band_rows)) for start in starts)
        )

    scheme = PostingScheme(
        minhash, hash_bands, posted=lambda shared: shared, min_collisions=1
    )
    clusters = cluster_by_similarity(documents, scheme, threshold, block_rows)
    return clusters.select("doc_id", col("component_id").alias("class_id"))
