"""Corpus table readers and production settings shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wardhouse.llm.mixing import cyclic_weights
from wardhouse.llm.url_filter import ALLOW, BLOCK, site_rule

SOURCE_WEIGHTS = cyclic_weights(3, 1, 2)
WORD_BUDGET = 1.5
MAX_COPIES = 2
SHARDS = 40
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
URL_RULES = (
    site_rule(ALLOW, "org", "/"),
    site_rule(BLOCK, "example.org", "/es/"),
    site_rule(BLOCK, "example.org", "/en/1"),
    site_rule(ALLOW, "com", "/fr/"),
    site_rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold, the one of `n_folds` that is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds == 0).alias("held_out")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out(CLASSIFIER_FOLDS))
