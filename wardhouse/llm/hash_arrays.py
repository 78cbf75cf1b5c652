"""Per-hash counts, aggregated by Spark into sorted arrays that workers memory-map.

Hashes are range-partitioned into shards. Tasks send their partial sums to each shard as one
compressed block, and one task per shard sums the blocks and writes an Arrow file to the shared
folder. Each file holds the sorted low halves of its hashes, an index on their high halves, and
dictionary-encoded rows of counts, since few rows are distinct. This takes five or six bytes per
hash. Hashes are truncated to 48 bits within a shard, so about one lookup in 200 million collides
and returns another hash's counts.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from posixpath import basename
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from wardhouse.llm.arrays import (
    lengths_to_offsets,
    factorize_hashes,
    list_array,
    factorize_sorted,
)
from wardhouse.llm.tables import store
from wardhouse.llm.words import sequence_hashes
from wardhouse.sources.scratch import create_scratch_folder

# Sorted distinct keys, and a matrix with one row per kind of count and one column per key.
PartialSums = tuple[np.ndarray, np.ndarray]

_BLOCK_SCHEMA = pa.schema({"shard": pa.int32(), "block": pa.binary()})


@dataclass(frozen=True)
class KeySpace:
    """Range partitioning of hashes into `shards` shards, with keys of up to 48 bits in each."""

    shards: int

    @property
    def span(self) -> int:
        return min(1 << 16, (2**32 - 1) // self.shards) << 32

    def distinct_keys(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys of `hashes` and the inverse indices."""
        return factorize_hashes(hashes // (2**64 // (self.shards * self.span) + 1))

    def by_shard(self, keys: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield each non-empty shard, its slice of the sorted `keys` and their offsets in it."""
        bounds = np.searchsorted(
            keys, np.arange(self.shards + 1, dtype=np.uint64) * self.span
        )
        for shard in np.flatnonzero(np.diff(bounds)).tolist():
            shard_slice = slice(bounds[shard], bounds[shard + 1])
            yield shard, shard_slice, (keys[shard_slice] - shard * self.span).view(
                np.int64
            )


@dataclass
class HashArrays:
    """A handle to the shard files. Only the handle is serialized with each task."""

    space: KeySpace
    folder: str
    files: dict[int, str]
    kinds: int
    _mapped: dict[int, list[np.ndarray]] = field(default_factory=dict, repr=False)

    def counts(
        self, hashes: np.ndarray, kinds: Sequence[int] | slice = slice(None)
    ) -> np.ndarray:
        """Look up counts, with one row per kind and one column per hash. Unseen hashes get 0."""
        keys, inverse = self.space.distinct_keys(hashes)
        rows = [np.zeros(self.kinds)]
        first_row = 1
        key_rows = np.zeros(len(keys), np.int64)
        for shard, shard_slice, offsets in self.space.by_shard(keys):
            if shard in self.files:
                index, tails, codes, distinct_rows = self._map(shard)
                found, positions = _search_shard(index, tails, offsets)
                # Copy only the referenced rows, and map each key to the index of its copied row.
                found_codes = codes.take(positions)
                used = (
                    np.bincount(found_codes, minlength=len(distinct_rows) // self.kinds)
                    > 0
                )
                key_rows[shard_slice][found] = (np.cumsum(used) + (first_row - 1)).take(
                    found_codes
                )
                rows.append(distinct_rows.reshape(-1, self.kinds)[used])
                first_row += len(rows[-1])
        return np.ascontiguousarray(np.vstack(rows).T[kinds]).take(
            key_rows.take(inverse), axis=1
        )

    def _map(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            folder = _mounted_path(self.folder) or SparkFiles.get(basename(self.folder))
            with pa.memory_map(f"{folder}/{self.files[shard]}") as file:
                columns = pa.ipc.open_file(file).get_batch(0).columns
            self._mapped[shard] = [column.values.to_numpy() for column in columns]
        return self._mapped[shard]


def sum_into_arrays(
    rows: DataFrame,
    compute_partial_sums: Callable[[pa.RecordBatch], Iterator[PartialSums]],
    space: KeySpace,
    num_kinds: int,
    summarize: Callable[[np.ndarray], list[int]],
) -> tuple[HashArrays, np.ndarray]:
    """Aggregate the partial sums of all batches of `rows`, round them and write the shard files.

    `summarize` reduces a shard's counts to a few statistics, whose totals are also returned.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "hash-arrays")

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, sums in compute_partial_sums(batch):
                packed = [
                    {"shard": shard, "block": _pack(offsets, sums[:, shard_slice])}
                    for shard, shard_slice, offsets in space.by_shard(keys)
                ]
                yield pa.RecordBatch.from_pylist(packed, _BLOCK_SCHEMA)

    def write(shard: pa.Table) -> pa.Table:
        return _write_shard(shard, folder, num_kinds, summarize)

    manifest = store(
        rows.mapInArrow(pack_blocks, "shard int, block binary")
        .repartitionById(space.shards, "shard")
        .groupBy("shard")
        .applyInArrow(write, "shard int, file string, summary array<long>")
    ).collect()
    if manifest and not _mounted_path(folder):
        spark.sparkContext.addFile(folder, recursive=True)
    summaries = [
        summarize(np.zeros((num_kinds, 0), np.int64)),
        *(row.summary for row in manifest),
    ]
    files = {row.shard: row.file for row in manifest}
    return HashArrays(space, folder, files, num_kinds), np.sum(summaries, axis=0)


def _pack(offsets: np.ndarray, sums: np.ndarray) -> bytes:
    # Delta-encode the offsets and group bytes by significance so leading zeros compress away.
    deltas = np.diff(offsets, prepend=0).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(b"".join([deltas.tobytes(), *sums]), 1)


def _unpack(block: bytes, num_kinds: int) -> PartialSums:
    data = np.frombuffer(zstandard.decompress(block), np.float64).reshape(
        num_kinds + 1, -1
    )
    deltas = np.ascontiguousarray(data[0].view(np.uint8).reshape(8, -1).T).view(
        np.int64
    )
    return np.cumsum(deltas), data[1:]


def _write_shard(
    blocks: pa.Table,
    folder: str,
    num_kinds: int,
    summarize: Callable[[np.ndarray], list[int]],
) -> pa.Table:
    """Sum a shard's blocks and write the result to an Arrow file.

    Each task attempt writes a separate file, and only the successful attempt's file is listed.
    """
    offsets, sums = zip(
        *(_unpack(block.as_py(), num_kinds) for block in blocks["block"])
    )
    keys, inverse = factorize_hashes(np.concatenate(offsets).view(np.uint64))
    counts = np.empty((num_kinds, len(keys)), np.int64)
    for kind in range(num_kinds):
        counts[kind] = np.bincount(
            inverse, np.concatenate([part[kind] for part in sums])
        ).round()
    del offsets, sums

    distinct, codes = factorize_sorted(sequence_hashes(counts.view(np.uint64)))
    representatives = np.empty(len(distinct), np.int64)
    representatives[codes] = np.arange(len(codes))
    arrays = {
        "index": lengths_to_offsets(np.bincount(keys.view(np.int64) >> 32)).astype(
            np.uint32
        ),
        "tails": keys.astype(np.uint32),
        "codes": codes.astype(np.min_scalar_type(len(distinct))),
        "distinct_rows": counts[:, representatives].T.astype(np.float64).ravel(),
    }
    batch = pa.record_batch(
        {n: list_array(a, np.array([0, len(a)])) for n, a in arrays.items()}
    )
    name = f"{uuid4().hex}.arrow"
    file_system, path = FileSystem.from_uri(
        _mounted_path(folder) or folder.replace("s3a:", "s3:")
    )
    with file_system.open_output_stream(f"{path}/{name}") as sink:
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
    return pa.table(
        {"shard": blocks["shard"][:1], "file": [name], "summary": [summarize(counts)]}
    )


def _search_shard(
    index: np.ndarray, tails: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys in a shard and their positions, using vectorized binary search."""
    pos, end = (
        index.take((keys >> 32) + side, mode="clip").astype(np.int64) for side in (0, 1)
    )
    targets = keys.astype(np.uint32)
    for power in reversed(range(int((end - pos).max()).bit_length())):
        probe = pos + ((1 << power) - 1)
        pos += ((probe < end) & (tails.take(probe, mode="clip") < targets)) * (
            1 << power
        )
    found = (pos < end) & (tails.take(pos, mode="clip") == targets)
    return found, pos[found]


def _mounted_path(folder: str) -> str | None:
    """Return the local path of a shared folder mounted on all nodes, or None for a remote URI.

    Mounted files are memory-mapped in place. Remote ones are fetched by Spark first.
    """
    uri = urlsplit(folder)
    return uri.path if uri.scheme in ("", "file") else None
