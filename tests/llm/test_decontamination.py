import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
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
    tokenize,
)
from tests.support import assert_rows_equal
from wardhouse.llm import queries
from wardhouse.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from wardhouse.operators.frames import create_small_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id long, text string"
TEXTS = st.lists(
    st.lists(st.sampled_from("abC"), max_size=12).map(", ".join), max_size=5
)


def brute_force_contamination(items, texts, ngram_size=13):
    """Yield the word count, matched word spans and sorted benchmark item ids for each text."""
    inverted_index = defaultdict(set)
    for item_id, item_text in items:
        words = tokenize(item_text, WORD_PATTERN)
        for start in range(max(len(words) - ngram_size + 1, 1)) if words else ():
            inverted_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, inverted_index))
    for text in texts:
        words, hit_positions, matched_ids = tokenize(text, WORD_PATTERN), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := inverted_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
        stops = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
        spans = [{"start": start, "stop": stop} for start, stop in zip(starts, stops)]
        yield len(words), spans, sorted(map(str, matched_ids - {None}))


def verdict(n_words, spans):
    n_hit = sum(span["stop"] - span["start"] for span in spans)
    return n_hit, n_hit > 0 and 20 * n_hit >= n_words


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 7))
def test_index_search_finds_all_matches(items, texts, ngram_size):
    texts = [*texts, " ".join(texts * 30)]
    item_rows = [(str(item_id), item_text) for item_id, item_text in enumerate(items)]
    schema = pa.schema({"item_id": pa.string(), "text": pa.string()})
    benchmark = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in item_rows], schema
    )
    actual = BenchmarkIndex(benchmark, ngram_size).search(pa.array(texts)).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        *brute_force_contamination(item_rows, texts, ngram_size)
    ]


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 400], ids=["one pass", "several passes"]
)
def test_edge_cases_match_brute_force(spark, index_bytes):
    rng = random.Random(3)
    passage = random_words("item", 60)
    items = [
        (9, " ".join(passage[:40])),
        (10, "-".join(passage[20:]).upper()),
        (2, "One!"),
    ]
    items += [
        (2, "One!"),
        (3, None),
        (4, "?"),
        (None, "a b a"),
        (5, " ".join(passage[5:18])),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{LONG_TEXT} {' '.join(passage)}",
        " ".join(passage[:12]),
    ]
    texts += [" ".join(passage[:13] + ["other"] * padding) for padding in (247, 248)]
    texts += [
        " ".join(passage[slice(*sorted(rng.sample(range(60), 2)))] * 2)
        for _ in range(20)
    ]

    corpus = with_conflicting_columns(
        documents(spark, enumerate(texts)), "spans", "n_hit", "earlier"
    )
    benchmark = create_small_df(spark, items, BENCHMARK_SCHEMA)
    result = find_contamination(corpus, benchmark, index_bytes=index_bytes)
    expected = [
        (doc_id, n_words, spans, item_ids, *verdict(n_words, spans))
        for doc_id, (n_words, spans, item_ids) in enumerate(
            brute_force_contamination(items, texts)
        )
    ]
    columns = ("doc_id", "n_words", "spans", "item_ids", "n_hit", "contaminated")
    assert_rows_equal(result.select(*columns), expected)


def test_drop_contaminated_preserves_clean_rows(spark):
    records = [(1, "clean"), (1, "clean"), (None, "the answer"), (2, None)]
    corpus = with_conflicting_columns(
        documents(spark, records), "contaminated", "document"
    )
    benchmark = create_small_df(spark, [(1, "The answer")], BENCHMARK_SCHEMA)
    assert_rows_equal(
        drop_contaminated(corpus, benchmark), corpus.filter("doc_id IS NOT NULL")
    )
    assert_rows_equal(drop_contaminated(corpus, benchmark.limit(0)), corpus)


def test_query_matches_brute_force(spark, sample_dir):
    items = [(row["item_id"], row["text"]) for row in table(sample_dir, "benchmark")]
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    expected = []
    for doc_id, (n_words, spans, item_ids) in zip(
        texts, brute_force_contamination(items, texts.values())
    ):
        n_hit, contaminated = verdict(n_words, spans)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, contaminated))
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, sample_dir), expected)
