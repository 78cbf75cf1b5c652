import random
from collections import defaultdict
from math import log

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows_equal
from wardhouse.llm import queries
from wardhouse.llm.mixing import (
    allocate_capped_targets,
    cyclic_weights,
    mix_sources,
    plan_mixture,
)


def reference_capped_targets(total, weights, caps):
    """Allocate `total` by weight, repeatedly capping targets and redistributing the excess."""
    capped = set()
    while True:
        uncapped = [i for i in range(len(caps)) if i not in capped]
        remaining, weight_sum = total - sum(caps[i] for i in capped), sum(
            weights[i] for i in uncapped
        )
        shares = {i: remaining * weights[i] / weight_sum for i in uncapped}
        if not (over_cap := {i for i in uncapped if shares[i] > caps[i]}):
            return [shares.get(i, cap) for i, cap in enumerate(caps)]
        capped |= over_cap


def group_by_source(df):
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.source].append(row)
    return groups


def test_capped_targets_match_iterative_reference():
    rng = random.Random(1)
    for _ in range(200):
        weights, caps = ([rng.randint(low, 9) for _ in range(6)] for low in (1, 0))
        total = rng.uniform(0, 1.2) * sum(caps)
        assert allocate_capped_targets(total, weights, caps) == pytest.approx(
            reference_capped_targets(total, weights, caps)
        )


def test_cyclic_weights_order_sources_by_code_point_with_null_last():
    weights = cyclic_weights(3, 1, 2)([None, "b", "\U0001f600", "B", "\uffff"])
    assert weights == {"B": 3, "b": 1, "\uffff": 2, "\U0001f600": 3, None: 1}


def test_query_meets_source_targets_with_exponentially_tilted_rates(spark, sample_dir):
    word_counts = {
        row["doc_id"]: len(tokenize(row["text"]))
        for row in table(sample_dir, "documents")
    }
    groups = dict(
        sorted(group_by_source(queries.source_mixture(spark, sample_dir)).items())
    )
    assert {
        row.doc_id: row.size for group in groups.values() for row in group
    } == word_counts

    totals = [sum(row.size for row in group) for group in groups.values()]
    targets = reference_capped_targets(
        1.5 * sum(totals), [3, 1, 2] * len(totals), [2 * size for size in totals]
    )
    for group, total, target in zip(groups.values(), totals, targets):
        assert {row.source_size for row in group} == {total}
        assert [row.target for row in group] == pytest.approx([target] * len(group))
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            target, rel=1e-5
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(r.size for r in group) / 2 + 1
        )
        assert all(abs(row.copies - row.rate) < 1 and row.copies <= 2 for row in group)
        tilts = [log(row.rate) / row.size for row in group if row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mixing_handles_edge_cases_regardless_of_row_order(spark):
    records = [
        (doc_id, text, None, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [(doc_id, "same size always", None, None) for doc_id in range(100, 400)]
    records += [(None, "no id", None, "small"), *[(7, "twice", None, "small")] * 2]
    records += [(500, "not wanted", None, "unlisted"), (501, None, None, "wordless")]
    corpus = with_conflicting_columns(
        documents(spark, records), "size", "copies", "tilt"
    )
    weights = {"odd": 200, None: 1, "small": 1, "wordless": 1}

    plan = plan_mixture(corpus, weights, budget=0.75)
    groups = group_by_source(plan.drop("text"))
    assert sum(map(len, groups.values())) == len(records)
    assert [row.copies for row in groups["small"]] == [2, 2, 2]
    assert [row.copies for row in groups["unlisted"] + groups["wordless"]] == [0, 1]
    assert (
        abs(sum(3 * row.copies for row in groups[None]) - groups[None][0].target) <= 1.5
    )
    assert sum(r.rate * r.size for r in groups["odd"]) == pytest.approx(
        groups["odd"][0].target
    )

    mixed = mix_sources(corpus.repartition(5), weights, budget=0.75)
    assert mixed.dtypes == corpus.dtypes
    plan_rows = [row for group in groups.values() for row in group]
    expected = [
        (row.doc_id, row.source, "mine") for row in plan_rows for _ in range(row.copies)
    ]
    assert_rows_equal(mixed.select("doc_id", "source", "copies"), expected)
