from collections import Counter, defaultdict
from math import log10

import duckdb
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows_equal, rows
from wardhouse.llm import hash_arrays, queries
from wardhouse.llm.language_model import fit_kneser_ney, score_texts
from wardhouse.llm.statements import TOKEN_FREQUENCY_SCORES_SQL

# Both markers contain a space, so they cannot collide with a real token.
START, END = "< s>", "</ s>"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *(self.discount(count_of_counts, k) for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(n, k):
        estimate = (
            n[k] and n[1] and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
        )
        return estimate if 0 < estimate < k else k / 2

    def grams(self, text):
        tokens = [START] * (self.order - 1) + tokenize(text) + [END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        token_counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not token_counts:
            return self.chance(ngram[1:])
        count = token_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in token_counts.values())
        discounted_count = count - discounts[min(count, 3)]
        return (discounted_count + backoff_mass * self.chance(ngram[1:])) / sum(
            token_counts.values()
        )

    def score(self, text):
        return sum(log10(self.chance(ngram)) for ngram in self.grams(text))


def skewed_text(seed):
    pairs = zip(
        random_words(seed, 25, vocabulary=4), random_words(-seed, 25, vocabulary=400)
    )
    return " ".join(word for pair in pairs for word in pair)


TRAINING = [*map(skewed_text, range(60)), skewed_text(0), *EDGE_CASE_TEXTS[:-1]]
UNSEEN = [*map(skewed_text, range(100, 110)), "never seen before"]


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(TRAINING, 3)
    for context in [(START, START), (START, "word1"), ("a", "b"), ("new", "word2")]:
        tokens = [*model.following[()], "unknown"]
        assert sum(
            model.chance((*context, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    training_df = documents(spark, enumerate(TRAINING)).repartition(3)
    model = fit_kneser_ney(training_df, order, shard_bytes=10_000)
    reference = ReferenceKneserNeyModel(TRAINING, order)
    texts = TRAINING + UNSEEN
    scored = score_texts(
        with_conflicting_columns(documents(spark, enumerate(texts)), "score"), model
    )
    assert_rows_equal(
        scored.select("doc_id", "score"), enumerate(map(reference.score, texts))
    )


def test_long_text_is_not_truncated_and_empty_corpus_is_supported(spark):
    corpus = documents(spark, [(None, EDGE_CASE_TEXTS[-1])])
    count_columns = ("n_tokens", "n_known")
    assert rows(score_texts(corpus, fit_kneser_ney(corpus)).select(*count_columns)) == [
        (150_001,) * 2
    ]
    empty_model = fit_kneser_ney(corpus.limit(0))
    assert rows(score_texts(corpus, empty_model).select(*count_columns, "score")) == [
        (150_001, 0, 0.0)
    ]
    assert score_texts(corpus.limit(0), empty_model).isEmpty()


def test_model_on_unmounted_storage_is_fetched_by_spark(spark, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_mounted_path", lambda folder: None)
    corpus = documents(spark, enumerate(TRAINING))
    scored = score_texts(corpus, fit_kneser_ney(corpus, 2)).select("doc_id", "score")
    assert_rows_equal(
        scored, enumerate(map(ReferenceKneserNeyModel(TRAINING, 2).score, TRAINING))
    )


def test_query_matches_sql_counts_and_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    result = queries.language_model_scores(spark, sample_dir).toArrow()
    corpus = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    expected = pa.table(corpus.query("documents", TOKEN_FREQUENCY_SCORES_SQL))
    assert_rows_equal(result.select(expected.schema.names), expected)
    held_out = [row for row in result.to_pylist() if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0
