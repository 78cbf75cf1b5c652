"""Secret scanning tests. All credentials are synthetic, from a seeded random generator."""

import random
import re
import string
from hashlib import sha256
from uuid import UUID

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, rows
from wardhouse.llm.secret_scan import (
    find_candidates,
    fit_secret_filter,
    score_findings,
    scan_secrets,
)
from wardhouse.operators.frames import create_small_df

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def make_labelled_findings(seed, count):
    """Yield labelled findings, some differing only in value, surrounding context or path."""
    rng = random.Random(seed)

    def random_token(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(20, 40)))

    for _ in range(count):
        placeholder = "_".join(
            rng.sample(["your", "api", "token", "here", "example"], 4)
        )
        yield rng.choice(
            [
                ("app/main.py", 'token = "', random_token(HEX), '"', True),
                ("deploy/prod.env", "PASSWORD=", random_token(MIXED), "\n", True),
                (None, "Authorization: Bearer ", random_token(MIXED), None, True),
                ("app/main.py", 'sha256 = "', random_token(HEX), '"', False),
                ("app/main.py", 'token = "', placeholder, '"', False),
                ("tests/fixture.py", 'token = "', random_token(HEX), '"', False),
                (
                    None,
                    None,
                    str(UUID(int=rng.getrandbits(128))),
                    " was the request",
                    False,
                ),
            ]
        )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, None, None, True),
        (None, None, "unlabelled", None, None),
    ]
    return fit_secret_filter(
        create_small_df(
            spark, [*make_labelled_findings(1, 700), *invalid_rows], FINDINGS_SCHEMA
        )
    )


def test_classifier_is_accurate_on_held_out_findings(spark, model):
    findings = with_conflicting_columns(
        create_small_df(spark, make_labelled_findings(2, 300), FINDINGS_SCHEMA),
        "length",
        "probability",
    )
    scored = score_findings(findings, model)
    assert scored.columns == findings.columns
    predictions = rows(scored.select("is_secret", "probability"))
    assert sum(
        label == (probability >= 0.5) for label, probability in predictions
    ) >= 0.98 * len(predictions)


def test_candidates_include_offsets_and_context(spark):
    text = 'é\U0001f600 key: "abcdef" and 0123456789abcdefgh== or x=tiny pwd=hunter2!\n'
    text += (
        "SERVICE_SECRET_ACCESS_KEY=opensesame http://a.example/b?token=letmein&page=2"
    )
    candidates = (
        find_candidates(documents(spark, [(1, text, None, "a.txt")]))
        .orderBy("start")
        .collect()
    )
    assert [row.value for row in candidates] == [
        *("abcdef", "0123456789abcdefgh==", "hunter2!", "SERVICE_SECRET_ACCESS_KEY"),
        *("opensesame", "//a.example/b", "letmein"),
    ]
    for row in candidates:
        assert text[: row.start].endswith(row.before)
        assert text[row.start :].startswith(row.value + row.after)
    assert (candidates[0].before, candidates[4].before) == (
        'é\U0001f600 key: "',
        f"{candidates[3].value}=",
    )


def test_scan_flags_secret_but_not_checksum_and_handles_edge_cases(spark, model):
    value = sha256(b"made up").hexdigest()[:32]
    text = f'{LONG_TEXT} sha256 = "{value}" {"and so on " * 9} token = "{value}"'
    records = [
        *enumerate(EDGE_CASE_TEXTS[:7]),
        *[(None, text, None, "app/main.py")] * 2,
    ]
    corpus = with_conflicting_columns(
        documents(spark, records), "value", "path", "start"
    )
    findings = scan_secrets(corpus, model)
    assert not re.search("Python|Pandas|Arrow|UDF", get_executed_plan(findings))
    digest = sha256(value.encode()).hexdigest()
    labels_by_offset = {text.index(value): False, text.rindex(value): True}
    expected = [
        (None, start, 32, digest, is_secret)
        for start, is_secret in labels_by_offset.items()
    ]
    assert_rows_equal(findings.drop("probability"), expected)
    assert scan_secrets(corpus.limit(0), model).isEmpty()


def test_model_trained_without_both_classes_flags_all_candidates(spark):
    model = fit_secret_filter(create_small_df(spark, [], FINDINGS_SCHEMA))
    findings = scan_secrets(documents(spark, [(1, "x" * 100_000)]), model)
    assert rows(findings.select("start", "length", "is_secret")) == [(0, 100_000, True)]
