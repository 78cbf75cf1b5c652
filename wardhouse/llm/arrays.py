"""NumPy and Arrow helpers for the work that tasks do on a batch of texts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Small enough for the arrays made from one chunk to stay in the processor's cache.
CHUNK_BYTES = 1 << 19
_HASHES_AT_ONCE = 1 << 18


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that applies `compute` to whole texts, about `chunk_bytes` at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    # The mark only keeps the optimizer from copying the call into filters, and so running it twice.
    return arrow_udf(apply, returns).asNondeterministic()


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut a batch between texts, into at least one chunk. Nulls become empty texts."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    cuts = [0, *(np.flatnonzero(np.diff(ends // chunk_bytes)) + 1), len(texts)]
    return (texts[start:stop] for start, stop in zip(cuts, cuts[1:]))


def flatten_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of texts without nulls, in a row, and the bounds of each text in them."""
    encoded = texts.cast(pa.large_binary())
    return b"".join(encoded.to_pylist()), lengths_to_offsets(
        pc.binary_length(encoded).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """For runs of these lengths in a row: run i lies between `bounds[i]` and `bounds[i + 1]`."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For runs of these lengths in a row, the number of each element's run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, in a row."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    filled = bounds[:-1] < bounds[1:]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Marks the first element of each run of equal values."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def factorize_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and each key's place among them. Repeats are never sorted."""
    encoded = pa.array(keys).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return distinct[order], places[encoded.indices.to_numpy()]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`sorted_distinct` for evenly spread keys of which few repeat.

    Sorting values is several times faster than sorting their order, so each key's position rides in
    its low bits. The rare keys that differ only in those bits are put right afterwards.
    """
    position_bits = len(hashes).bit_length()
    packed = hashes << (64 - int(hashes.max(initial=1)).bit_length())
    packed &= 2**64 - (1 << position_bits)
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & ((1 << position_bits) - 1)).view(np.int64)
    in_order = hashes.take(order)
    if (in_order[1:] < in_order[:-1]).any():
        order = order.take(np.argsort(in_order, kind="stable"))
        in_order = hashes.take(order)
    is_new = run_starts(in_order)
    places = np.empty_like(order)
    places[order] = np.cumsum(is_new) - 1
    return in_order.compress(is_new), places


def find_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of `keys` occur in `sorted_keys`, and the places of those that do."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool), np.zeros(0, np.int64)
    places = np.searchsorted(sorted_keys, keys)
    found = sorted_keys.take(places, mode="clip") == keys
    return found, places[found]


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """The sizes of the intersections of `sets[left[i]]` and `sets[right[i]]`, all sorted hashes.

    Each hash that two sets hold gets a bit, so a pair costs one AND per 64 such hashes. The hashes
    are taken range by range, which bounds the memory however large the sets are.
    """
    steps = sum(map(len, sets)) // _HASHES_AT_ONCE + 1
    cuts = np.arange(1, steps, dtype=np.uint64) * ((2**64 - 1) // steps)
    common = np.zeros(len(left), np.int64)
    for parts in zip(*(np.split(hashes, hashes.searchsorted(cuts)) for hashes in sets)):
        codes = pa.array(np.concatenate(parts)).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        kept = is_shared[codes]
        bits = (np.cumsum(is_shared) - 1)[codes[kept]]
        holders = lengths_to_run_ids(np.array(list(map(len, parts))))[kept]
        words = np.zeros((np.count_nonzero(is_shared) // 64 + 1, len(sets)), np.int64)
        np.add.at(words.ravel(), bits // 64 * len(sets) + holders, 1 << bits % 64)
        for word in words.view(np.uint64):
            common += np.bitwise_count(word.take(left) & word.take(right))
    return common


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers: the finalizer of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
