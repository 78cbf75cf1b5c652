from collections import Counter, defaultdict
from math import log2

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows
from wardhouse.llm import queries
from wardhouse.llm.language_id import fit_languages, identify_languages

TRAINING = {
    "de": [
        "der hund läuft über die straße",
        "die katze schläft und der vogel singt",
        "öl",
    ],
    "en": ["the dog runs over the street", "The cat sleeps and the bird sings", "a"],
}


def reference_code_bits(training_texts, text, order):
    """Return the text's code length in bits under byte-level PPM (method C, with exclusions)."""
    context_counts = defaultdict(Counter)
    for sample in (sample.lower().encode() for sample in training_texts):
        for pos, byte in enumerate(sample):
            for length in range(min(pos, order) + 1):
                context_counts[sample[pos - length : pos]][byte] += 1
    bits, data = 0.0, text.lower().encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for length in range(min(pos, order), -1, -1):
            if byte_counts := context_counts[data[pos - length : pos]]:
                total = len(byte_counts) + sum(
                    byte_counts[symbol] for symbol in byte_counts.keys() - excluded
                )
                bits += log2(total / (byte_counts[byte] or len(byte_counts)))
                if byte_counts[byte]:
                    break
                excluded |= byte_counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture
def training(spark):
    records = [(1, text, lang) for lang, texts in TRAINING.items() for text in texts]
    return documents(
        spark, [*records, records[0], (2, None, "xx"), (3, "unlabelled", None)]
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(training, order):
    texts = [
        "",
        "t",
        "The Bird runs",
        "über die katze",
        "quiz \U0001f600 \x00 42",
        "the the thx",
    ]
    bits = fit_languages(training, order).code_lengths(pa.array(texts))
    for actual, training_texts in zip(bits, TRAINING.values(), strict=True):
        assert actual == pytest.approx(
            [reference_code_bits(training_texts, text, order) for text in texts]
        )


def test_only_texts_containing_letters_get_a_language(spark, training):
    models = fit_languages(training)
    mostly_german = "the street " * 10 + "die straße " * 100_000
    texts = [*EDGE_CASE_TEXTS[:3], "12 ?! ½", "語", mostly_german, "the dog"]
    corpus = documents(spark, enumerate(texts))
    result = identify_languages(with_conflicting_columns(corpus, "score"), models)
    predictions = rows(result.select("doc_id", "lang_pred", "score"))
    assert [row[1:] for row in predictions[:4]] == [("und", 0.0)] * 4
    assert predictions[4][1] in TRAINING and [row[1] for row in predictions[5:]] == [
        "de",
        "en",
    ]
    assert all(0.5 <= row[2] <= 1 for row in predictions[4:])
    assert identify_languages(corpus.limit(0), models).isEmpty()


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    corpus = documents(spark, [(1, "same", "zz"), (2, "same", "aa")])
    for training_df, expected in (
        (corpus, ("aa", 0.5)),
        (corpus.limit(0), ("und", 0.0)),
    ):
        result = identify_languages(corpus, fit_languages(training_df))
        assert_rows_equal(result.select("lang_pred", "score"), [expected] * 2)


def test_handles_invalid_utf8(spark):
    # The text is deliberately corrupted.
    corpus = spark.sql("SELECT CAST(x'646F67FFC3' AS string) AS text, 'en' AS lang")
    assert identify_languages(corpus, fit_languages(corpus)).first().lang_pred == "en"


def test_small_sample_includes_every_language(spark):
    records = [
        (doc_id, " ".join(random_words(doc_id, 50)), "hot") for doc_id in range(300)
    ]
    corpus = documents(spark, [*records, (300, "ein langer text " * 1_000, "rare")])
    assert list(fit_languages(corpus, sample_bytes=100).trees) == ["hot", "rare"]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    held_out = (
        queries.language_predictions(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 0
    )
