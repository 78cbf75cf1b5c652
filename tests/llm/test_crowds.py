import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import brute_force_components, documents, jaccard, random_words
from tests.support import assert_rows_equal, rows
from wardhouse.llm import arrays, linking
from wardhouse.llm.crowds import with_pruning_columns
from wardhouse.llm.near_duplicates import near_duplicate_groups
from wardhouse.operators.frames import create_small_df

MIN_SIMILARITY = Fraction(4, 5)


def test_pruning_limits_tiles_for_templated_pages_without_losing_links(
    spark, monkeypatch
):
    template = random_words("template", 150)
    pages = [template + random_words(seed, 30, vocabulary=10**9) for seed in range(300)]
    near_duplicates = [[*page[:-1], "changed"] for page in pages[:5]]
    texts = dict(enumerate(map(" ".join, pages + near_duplicates)))
    assignment_counts = []
    assign_tiles = linking._seats

    def assign_tiles_spy(*args):
        assignments = assign_tiles(*args)
        assignment_counts.append(assignments.count())
        return assignments

    monkeypatch.setattr(linking, "_seats", assign_tiles_spy)
    monkeypatch.setattr(linking, "_FEW_BLOCKS", 1)
    groups = near_duplicate_groups(documents(spark, texts.items()), block_rows=4)
    assert_rows_equal(
        groups.select("doc_id", "component_id"),
        brute_force_components(texts, 5).items(),
    )
    # Comparing against every block under a single hub would take 77 tile assignments per page.
    assert assignment_counts[0] < 10 * len(texts)


def test_pruning_bounds_overlap_and_keeps_an_active_endpoint_per_unknown_link(spark):
    rng = random.Random(3)
    shingle_sets = {}
    hub_by_doc = {}
    for hub in range(0, 600, 100):
        template = range(hub * 1_000, hub * 1_000 + 100)
        for doc_id in range(hub, hub + (4 if hub == 500 else 60)):
            template_sample = rng.sample(template, 100 - rng.randint(0, hub // 50))
            shingle_sets[doc_id] = {
                *template_sample,
                *(-rng.randrange(1, 9_000) for _ in range(rng.randint(4, 22))),
            }
            hub_by_doc[doc_id] = hub
    linked = {
        doc_id: jaccard(shingle_sets[doc_id], shingle_sets[hub]) >= MIN_SIMILARITY
        for doc_id, hub in hub_by_doc.items()
        if doc_id != hub
    }
    hub_edges = create_small_df(
        spark,
        (
            (doc_id, hub_by_doc[doc_id], len(shingle_sets[doc_id]), linked[doc_id])
            for doc_id in linked
        ),
        "doc_id long, hub long, size long, linked boolean",
    )
    profile_rows = (
        (doc_id, sorted(shingles)) for doc_id, shingles in shingle_sets.items()
    )
    profiles = create_small_df(spark, profile_rows, "doc_id long, shingles array<long>")
    pruning_rows = rows(
        with_pruning_columns(hub_edges, profiles, MIN_SIMILARITY, 4).select(
            "doc_id", "shared", "active"
        )
    )
    shared_counts = {doc_id: count for doc_id, count, _ in pruning_rows}
    active_ids = {doc_id for doc_id, _, is_active in pruning_rows if is_active}

    assert len(pruning_rows) == len(linked)
    assert 0 < len(active_ids) < list(linked.values()).count(False)
    for a, b in combinations(linked, 2):
        if hub_by_doc[a] == hub_by_doc[b] and not (linked[a] and linked[b]):
            assert len(shingle_sets[a] & shingle_sets[b]) <= min(
                shared_counts[a], shared_counts[b]
            )
            assert jaccard(
                shingle_sets[a], shingle_sets[b]
            ) < MIN_SIMILARITY or active_ids & {a, b}


@pytest.mark.parametrize("at_once", [50, 1 << 18])
def test_intersection_sizes_match_python_sets_for_any_batch_size(monkeypatch, at_once):
    monkeypatch.setattr(arrays, "_HASHES_AT_ONCE", at_once)
    rng = random.Random(1)
    hash_pool = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    hash_sets = [
        set(rng.sample(hash_pool, size)) for size in (0, 1, 5, 64, 65, 200, 402, 402)
    ]
    pairs = list(combinations(range(len(hash_sets)), 2))
    sorted_hashes = [np.array(sorted(hashes), np.uint64) for hashes in hash_sets]
    actual = arrays.intersection_sizes(sorted_hashes, *np.array(pairs).T)
    assert actual.tolist() == [len(hash_sets[a] & hash_sets[b]) for a, b in pairs]
