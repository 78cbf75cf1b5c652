import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_executed_plan,
    rows,
    settings,
)
from wardhouse.llm import queries
from wardhouse.llm.sharding import assign_shards, write_shards


def assert_balanced_and_stratified(assignments, num_shards):
    """Assert that (source, shard, slot) rows form balanced shards, stratified by source."""
    rows_by_shard = defaultdict(list)
    for source, shard, slot in assignments:
        rows_by_shard[shard].append((slot, source))
    assert sorted(rows_by_shard) == list(range(num_shards))
    assert (
        max(map(len, rows_by_shard.values())) - min(map(len, rows_by_shard.values()))
        <= 1
    )
    source_counts = Counter(source for source, _, _ in assignments)
    for shard in rows_by_shard.values():
        assert sorted(slot for slot, _ in shard) == list(range(len(shard)))
        shard_source_counts = Counter(source for _, source in shard)
        for source, count in source_counts.items():
            share = count / len(assignments)
            assert abs(
                shard_source_counts[source] - share * len(shard)
            ) <= 1 + share * len(source_counts)


def test_query_returns_metadata_and_shard_for_every_document(spark, sample_dir):
    result = queries.shard_assignment(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    assert_balanced_and_stratified(rows(result.select("source", "shard", "slot")), 40)
    texts = {
        row["doc_id"]: row["text"].encode() for row in table(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(result.drop("source", "shard", "slot"), expected)


def test_sharding_handles_skew_duplicates_and_nulls_regardless_of_row_order(
    spark, tmp_path
):
    records = [(doc_id, "text", None, "hot") for doc_id in range(500)] + [
        (1, "copy", None, None)
    ] * 300
    records += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS]
    corpus = with_conflicting_columns(documents(spark, records), "shard", "rank")
    sharded = assign_shards(corpus, 7)
    assert sharded.columns == [*corpus.columns, "slot"]
    assert_rows_equal(sharded.drop("shard", "slot"), corpus.drop("shard"))
    assert_balanced_and_stratified(rows(sharded.select("source", "shard", "slot")), 7)
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(assign_shards(corpus.repartition(5), 7), sharded)

    write_shards(sharded.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    slots = [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ]
    assert len(slots) > 100 and slots == list(range(len(slots)))


def test_seed_controls_order_and_extra_shards_stay_empty(spark):
    corpus = documents(spark, enumerate("abcdefghij"))
    seed0_rows, seed1_rows = (rows(assign_shards(corpus, 40, seed)) for seed in (0, 1))
    assert seed0_rows != seed1_rows
    assert len({row[-2] for row in seed0_rows}) == 10 and {
        row[-1] for row in seed0_rows
    } == {0}
