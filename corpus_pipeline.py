"""From a raw corpus to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All but the last preserve the input columns,
regardless of their names. In every stage, texts are never truncated, null text is treated as empty,
and empty input produces empty output.

Run it as `python corpus_pipeline.py CORPUS SHARDS`, or through `spark-submit`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardhouse.llm import recipe
from wardhouse.llm.decontamination import drop_contaminated
from wardhouse.llm.mixing import mix_sources
from wardhouse.llm.near_duplicates import drop_near_duplicates
from wardhouse.llm.sharding import assign_shards, sort_by_shard, write_shards
from wardhouse.llm.tables import materialize_result
from wardhouse.llm.toxicity import drop_toxic, fit_toxicity
from wardhouse.session import get_or_create_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any scoring 0.5 or more.

    The score depends only on the text, so duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, fit_toxicity(docs, recipe.training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard similarity >= 0.8, 5-word shingles).

    Rows sharing an id are deduplicated. Texts with no words and rows with a null id are all kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the words overlap with the benchmark.

    The check depends only on the text, so duplicate rows are kept or dropped together. Texts with
    no words are kept.
    """
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word budget.

    Copies keep their id. Null counts as a separate source, and duplicate rows are treated alike.
    """
    return mix_sources(
        docs, recipe.SOURCE_WEIGHTS, recipe.WORD_BUDGET, recipe.MAX_COPIES
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign `shard` and `slot`, stratified by source, and sort by them.

    Every row, including duplicates, gets a unique (shard, slot). Existing columns with these names
    are overwritten.
    """
    return sort_by_shard(assign_shards(docs, recipe.SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each result is written as Parquet to the shared scratch folder and read back by the next stage.
    It is deleted as soon as that stage's own result is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return recipe.read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("shards", help="a new folder, which gets a subfolder per shard")
    args = parser.parse_args()
    write_shards(run(get_or_create_session("corpus"), args.corpus), args.shards)


if __name__ == "__main__":
    main()
