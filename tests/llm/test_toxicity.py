import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows
from wardhouse.llm import queries
from wardhouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from wardhouse.operators.frames import create_small_df

# Made-up insults.
INSULTS = [f"grum{ending}" for ending in ("ble", "bix", "gog", "pus", "wart", "zle")]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text(seed, toxic):
    rng = random.Random(seed)
    words = random_words(seed, 120, vocabulary=400)
    for _ in range(4 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    records = [(doc_id, make_text(doc_id, toxic)) for doc_id, toxic in labels]
    duplicate_text = f"{make_text(-1, 1)} harmless unusual phrases"
    records += [(doc_id, duplicate_text) for doc_id in range(500, 700)] + [
        (700, None),
        (None, "no id"),
    ]
    labels += [(doc_id, 1) for doc_id in range(500, 701)] + [
        (None, 1),
        (1, None),
        (2, 0),
    ]
    return fit_toxicity(
        documents(spark, records), create_small_df(spark, labels, LABELS_SCHEMA)
    )


@settings(deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    def brute_force(start, stop):
        spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
        best = max(((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,))
        if best[0] <= 0:
            return []
        total, _, a, b = best
        return [*brute_force(start, a), (a, b, total), *brute_force(b, stop)]

    assert maximal_segments(np.array(scores, float)) == brute_force(0, len(scores))


def test_drop_toxic_filters_unseen_documents(spark, model):
    corpus = documents(
        spark, ((doc_id, make_text(doc_id, doc_id % 2)) for doc_id in range(1000, 1200))
    )
    filtered_df = drop_toxic(
        with_conflicting_columns(corpus, "score", "passages"), model
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(doc_id, "mine") for doc_id in range(1000, 1200, 2)],
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    insult = " ".join(INSULTS).upper()
    text = f"{LONG_TEXT} {insult}, {LONG_TEXT} {insult}!"
    [scored] = (
        score_toxicity(documents(spark, [(1, text)]), model).drop("text").collect()
    )
    assert [(p.start, p.stop) for p in scored.passages] == [
        (150_000, 150_006),
        (300_006, 300_012),
    ]
    assert scored.score > 0.5 and all(0 <= p.p_value < 0.01 for p in scored.passages)


def test_edge_case_texts_and_benign_words_from_toxic_duplicates_are_not_flagged(
    spark, model
):
    corpus = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, None, "harmless unusual phrases"])
    )
    scored = rows(
        score_toxicity(with_conflicting_columns(corpus, "score"), model).select(
            "score", "passages"
        )
    )
    assert len(scored) == len(EDGE_CASE_TEXTS) + 2
    assert all(0 <= score < 0.5 and passages == [] for score, passages in scored)


def test_drops_nothing_without_toxic_training_examples(spark):
    corpus = documents(spark, [(1, make_text(1, 1)), (2, None)])
    model = fit_toxicity(
        corpus, create_small_df(spark, [(1, 0), (3, 1)], LABELS_SCHEMA)
    )
    assert_rows_equal(drop_toxic(corpus, model), corpus)


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table(sample_dir, "labels")}
    result = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(result) == len(table(sample_dir, "documents"))
    held_out = [row for row in result if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in held_out) >= 0.93 * len(
        held_out
    )
    assert all(row.predicted == (row.score >= 0.5) for row in result)
