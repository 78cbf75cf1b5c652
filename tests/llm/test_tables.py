from tests.support import rows
from wardhouse.llm.tables import bounded_sample, store, materialize_result
from wardhouse.sources import files


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        rows(bounded_sample(spark.range(0, 2_000, 1, num_partitions), 100))
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(set(sample_a)) == 100
    assert len(rows(bounded_sample(spark.range(100), 100))) == 100


def test_materialized_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(store(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert rows(materialize_result(spark, build_result)) == [(1,), (2,)]
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )
