import random
from math import comb

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    jaccard,
    random_words,
    get_shingles,
    table,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, assert_rows_equal, rows, settings
from wardhouse.llm import linking, queries, tables
from wardhouse.llm.fingerprints import (
    fingerprint,
    cluster_by_fingerprint,
    estimate_jaccard,
)
from wardhouse.llm.near_duplicates import (
    drop_near_duplicates,
    match_threshold,
    near_duplicate_groups,
)
from wardhouse.operators.frames import create_small_df


@pytest.fixture(scope="module")
def texts():
    """Build duplicates, a transitive chain, pairs around the threshold and boilerplate pairs."""
    rng, word_lists = random.Random(5), []

    def replace_random_words(words, num_edits):
        edited = list(words)
        for pos in rng.sample(range(len(words)), num_edits):
            edited[pos] = f"new{rng.random()}"
        return edited

    word_lists += [random_words("copies", 30)] * 40
    word_lists += [
        replace_random_words(random_words("family", 90), rng.randint(0, 4))
        for _ in range(60)
    ]
    word_lists += [
        random_words("chain", 400)[start : start + 100] for start in range(0, 300, 8)
    ]
    for num_shared in (79, 80, 81):
        base = random_words(num_shared, 103, vocabulary=10**9)
        word_lists += [base, base[: num_shared + 3]]
    for seed in range(25):
        page = random_words("boilerplate", 70) + random_words(seed, 11)
        word_lists += [page, page[:-3] + random_words(-seed, 3)]
    all_texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        None,
        "",
        f"{LONG_TEXT} and more",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(all_texts)), all_texts))


def test_groups_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(tables, "_BROADCAST_ROWS", -1)
    monkeypatch.setattr(linking, "_LAST_LINKS", 20)
    monkeypatch.setattr(linking, "_FEW_BLOCKS", 1)
    components = brute_force_components(texts, 4)
    corpus = with_conflicting_columns(
        documents(spark, texts.items()), "kept", "hub"
    ).repartition(3)
    with settings(spark, NO_BROADCAST_CONF):
        groups = near_duplicate_groups(corpus, shingle_words=4, block_rows=8)
    expected = [
        (
            doc_id,
            1,
            len(get_shingles(text, 4)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(groups, expected)


def test_fingerprint_clusters_match_brute_force(spark, texts):
    corpus = documents(spark, [*texts.items(), *texts.items(), (None, "one")])
    clusters = cluster_by_fingerprint(
        with_conflicting_columns(corpus, "class_id"), block_rows=8
    )
    assert_rows_equal(clusters, brute_force_components(texts, 5).items())


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    expected = [
        (
            doc_id,
            len(get_shingles(texts[doc_id], 4)),
            component_id,
            component_id == doc_id,
        )
        for doc_id, component_id in brute_force_components(texts, 4).items()
    ]
    assert_rows_equal(queries.near_duplicates(spark, sample_dir), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_null_ids(spark):
    records = [
        (2, "a b c"),
        (2, "a b c"),
        (3, "A  b C"),
        (3, "a b c"),
        (4, None),
        (5, None),
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*records, (None, "a b c")]), "kept", "component_id"
    )
    deduplicated = drop_near_duplicates(corpus)
    assert deduplicated.dtypes == corpus.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (2, 4, 5, None)],
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_fingerprint(documents(spark, [])).isEmpty()


def test_match_threshold_is_highest_within_false_negative_limit():
    def false_negative_rate(min_matches):
        return sum(
            comb(96, hits) * 0.8**hits * 0.2 ** (96 - hits)
            for hits in range(min_matches)
        )

    min_matches = match_threshold(96, 0.8, 1e-5)
    assert (
        false_negative_rate(min_matches) <= 1e-5 < false_negative_rate(min_matches + 1)
    )
    assert match_threshold(96, 1.0, 1e-5) == 96


def test_estimate_jaccard_approximates_exact_similarity(spark):
    base = random_words(0, 2_000)
    pairs = [
        (" ".join(base[:1000]), " ".join(base[start : start + 1000]))
        for start in range(0, 1001, 100)
    ]
    pairs += [(LONG_TEXT, LONG_TEXT[: len(LONG_TEXT) // 8])]
    pair_rows = ((pair_id, *pair) for pair_id, pair in enumerate(pairs))
    fingerprints = create_small_df(
        spark, pair_rows, "n int, a string, b string"
    ).select("n", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    for pair_id, estimate in rows(fingerprints.select("n", estimate_jaccard("a", "b"))):
        exact = jaccard(*(get_shingles(text, 5) for text in pairs[pair_id]))
        assert abs(estimate - exact) <= 4 * (exact * (1 - exact) / 120) ** 0.5


def test_fingerprint_depends_only_on_text(spark):
    corpus = documents(spark, enumerate(EDGE_CASE_TEXTS * 2)).repartition(3)
    fingerprints = dict(rows(corpus.select("doc_id", fingerprint("text"))))
    assert all(
        fingerprints[i] == fingerprints[i + len(EDGE_CASE_TEXTS)]
        for i in range(len(EDGE_CASE_TEXTS))
    )
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[4]
    )
    assert len(set(fingerprints.values())) == len(EDGE_CASE_TEXTS) - 3
