"""Queries that apply each corpus operator to a full table, as functions of (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from wardhouse.llm import recipe
from wardhouse.llm.decontamination import find_contamination
from wardhouse.llm.language_id import fit_languages, identify_languages
from wardhouse.llm.language_model import fit_kneser_ney, score_texts
from wardhouse.llm.mixing import plan_mixture
from wardhouse.llm.near_duplicates import near_duplicate_groups
from wardhouse.llm.recipe import held_out, read_table, training_labels
from wardhouse.llm.sharding import assign_shards
from wardhouse.llm.toxicity import fit_toxicity, score_toxicity
from wardhouse.llm.url_filter import apply_url_rules

_RECORD_HEADER_BYTES = 16


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mixture(
        documents, recipe.SOURCE_WEIGHTS, recipe.WORD_BUDGET, recipe.MAX_COPIES
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict and the rule that matched."""
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), recipe.URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    is_held_out = held_out(recipe.CLASSIFIER_FOLDS)
    return scored.select("doc_id", is_held_out, "score", predicted, "passages")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (4-word shingles) and whether it is kept."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for a manifest.

    Shards are balanced by row count. Changing the number of shards reassigns all rows, so
    `grown_shard` is always null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (zeroifnull(octet_length("text")).cast("long") + _RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return assign_shards(
        records, recipe.SHARDS, identity=["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a trigram model of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(recipe.LANGUAGE_MODEL_FOLDS)
    model = fit_kneser_ney(documents.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with the count and hash of the matching items."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labelled documents not held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(recipe.CLASSIFIER_FOLDS)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~is_held_out))
    )
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")
