"""MinHash signatures over sets of word shingles (Broder, 1997)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from wardhouse.llm.arrays import (
    list_array,
    run_sums,
    mix64,
    struct_array,
    make_text_udf,
)
from wardhouse.llm.words import Hashes, shingle_sets, split_words

_DIGEST_TYPE = "struct<low: long, high: long>"


@dataclass(frozen=True)
class MinHash:
    """A family of permutations `a * x + b mod 2^64`, with odd `a`, over hashed shingles.

    Two signatures match at a coordinate with probability equal to the Jaccard similarity of their
    sets. Texts are split on ASCII whitespace, and A-Z is lowercased.
    """

    permutations: int
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.permutations < 1 or self.shingle_words < 1:
            raise ValueError(
                "MinHash needs at least one permutation and one word per shingle"
            )

    def sets(self, texts: pa.Array) -> Hashes:
        return shingle_sets(split_words(texts), self.shingle_words)

    def signatures(self, sets: Hashes) -> np.ndarray:
        """Return one signature row per set. Rows for empty sets are filled with the uint64 max."""
        counter = np.arange(1, 2 * self.permutations + 1, dtype=np.uint64)
        coefficients = mix64(mix64(counter) + self.seed % 2**64).reshape(-1, 2)
        non_empty = sets.lengths > 0
        starts = sets.bounds[:-1][non_empty]
        min_hashes = np.empty((self.permutations, len(starts)), np.uint64)
        permuted = np.empty_like(sets.values)
        for row, (multiplier, offset) in zip(min_hashes, coefficients):
            np.multiply(sets.values, multiplier | 1, out=permuted)
            permuted += offset
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.full((len(non_empty), self.permutations), 2**64 - 1, np.uint64)
        signatures[non_empty] = min_hashes.T
        return signatures

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's 128-bit `digest`, `n_shingles` and `signature`."""

        def compute(texts: pa.Array) -> pa.Array:
            sets = self.sets(texts)
            min_hashes = self.signatures(sets).view(np.int64).ravel()
            signature = list_array(
                min_hashes, np.arange(len(texts) + 1) * self.permutations
            )
            return struct_array(
                digest=_compute_digests(sets),
                n_shingles=sets.lengths,
                signature=signature,
            )

        schema = f"digest {_DIGEST_TYPE}, n_shingles long, signature array<long>"
        return make_text_udf(compute, schema)(text)

    def full_set(self, text: Column | str) -> Column:
        """Return a struct of the set's `digest` and all its `shingles`, sorted as unsigned."""

        def compute(texts: pa.Array) -> pa.Array:
            sets = self.sets(texts)
            shingles = list_array(sets.values.view(np.int64), sets.bounds)
            return struct_array(digest=_compute_digests(sets), shingles=shingles)

        return make_text_udf(compute, f"digest {_DIGEST_TYPE}, shingles array<long>")(
            text
        )


def _compute_digests(sets: Hashes) -> pa.StructArray:
    return struct_array(
        low=run_sums(sets.values, sets.bounds).view(np.int64),
        high=run_sums(mix64(sets.values), sets.bounds).view(np.int64),
    )
