import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from wardhouse.operators.frames import create_small_df

# Made-up insults.
INSULTS = ["grumble", "grumbix", "grumgog", "grumpus"]
CLEAN = range(200)
TOXIC = range(200, 260)
COPIES = range(260, 290)
CONTAMINATED = range(290, 300)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_words = random_words("item", 30)
    texts = {doc_id: random_words(doc_id, 100, vocabulary=300) for doc_id in range(300)}
    for doc_id in TOXIC:
        texts[doc_id][40:40] = random.Random(doc_id).sample(INSULTS, 3)
    for doc_id in COPIES:
        texts[doc_id] = [*texts[doc_id % 3], f"edit{doc_id}"]
    for doc_id in CONTAMINATED:
        texts[doc_id] += benchmark_words
    records = [
        (doc_id, " ".join(words), "en", f"src{doc_id % 3}")
        for doc_id, words in texts.items()
    ]
    records += [
        (-1 - i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    records += [records[5], (None, "without an id", None, None)]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, 260, 2)]
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, records), "score", "kept", "size", "spans"
        ),
        "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, " ".join(benchmark_words))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_columns(spark, corpus_dir):
    result = corpus_pipeline.run(spark, corpus_dir)
    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert result.dtypes == [*input_df.dtypes, ("shard", "int"), ("slot", "bigint")]
    assert result.drop("shard", "slot").subtract(input_df).isEmpty()

    output_rows = result.collect()
    copy_counts = Counter(row.doc_id for row in output_rows)
    assert not copy_counts.keys() & {*TOXIC, *COPIES, *CONTAMINATED}
    assert {copy_counts[doc_id] for doc_id in CLEAN if doc_id % 3 == 0} == {2} and max(
        copy_counts.values()
    ) == 2
    source_counts = Counter(row.source for row in output_rows)
    assert abs(source_counts["src2"] - 2 * source_counts["src1"]) <= 2
    assert len({(row.shard, row.slot) for row in output_rows}) == len(output_rows)
    assert {row.shard for row in output_rows} == set(range(40))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    empty_df = documents(spark, [])
    result = stage(spark, empty_df, corpus_dir)
    assert result.isEmpty()
    assert result.columns == empty_df.columns + ["shard", "slot"] * (name == "sharding")
