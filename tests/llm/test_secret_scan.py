"""The scan detects secrets and filters out false positives. All credentials are synthetic, derived from hashes."""

from base64 import b64encode
from hashlib import sha256

import pytest

from caseloom.frames import local_frame
from caseloom.llm.secret_scan import find_candidates, scan_secrets, train_secret_filter
from tests.helpers import assert_rows, physical_plan
from tests.llm.texts import generate_words, add_conflicting_columns

FILE_SCHEMA = "doc_id long, path string, text string"
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def finding(number):
    """Build a labeled finding. Variants are separable only by context, path, dictionary or character features."""
    digest = sha256(str(number).encode())
    hex_value = digest.hexdigest()[:40]
    base64_value = b64encode(digest.digest()).decode()[:30] + "7"
    value, keyword, path, is_secret = [
        (hex_value, "token", "app/settings.py", True),
        (base64_value, "api_key", "app/settings.py", True),
        (hex_value, "commit", "app/settings.py", False),
        (base64_value, "api_key", "tests/fixtures.py", False),
        (f"insertYourSecretTokenHere{number}", "api_key", "app/settings.py", False),
        (str(number % 10) * 40, "token", "app/settings.py", False),
    ][number % 6]
    first_word, last_word = generate_words(number, 2)
    return value, f'{first_word} {keyword} = "', f'" {last_word}', path, is_secret


@pytest.fixture(scope="module")
def secret_filter(spark):
    edge_cases = [
        (None, None, None, None, True),
        ("abcdefgh", None, None, None, None),
        ("", None, None, None, False),
    ]
    findings = local_frame(
        spark, [*map(finding, range(300)), *edge_cases], FINDING_SCHEMA
    )
    return train_secret_filter(
        add_conflicting_columns(findings, "label _features word"),
        max_findings=250,
        n_context_words=20,
    )


def test_find_candidates_returns_values_offsets_and_context(frame):
    values = [
        "0123456789abcdef",
        "hunter22",
        "p4ss!word",
        "s3cret",
        "aB" * 8 + "." + "c" * 16 + "==",
    ]
    text = "\U0001f600 {} a = '{}', X={}; db://me:{}@host {} but not averyverylongplainword or 12345".format(
        *values
    )
    candidates = (
        find_candidates(frame([(1, None, text)], FILE_SCHEMA))
        .orderBy("start")
        .collect()
    )
    assert [(row.start, row.value) for row in candidates] == [
        (text.index(value), value) for value in values
    ]
    assert (candidates[1].before, candidates[1].after) == (" a = '", "', X=")


def test_held_out_findings_are_classified_correctly(frame, secret_filter):
    findings = {doc_id: finding(doc_id) for doc_id in range(1000, 1300)}
    rows = [
        (doc_id, path, before + value + after)
        for doc_id, (value, before, after, path, _) in findings.items()
    ]
    result = scan_secrets(frame(rows, FILE_SCHEMA), secret_filter)
    assert {row.doc_id for row in result.collect()} == {
        doc_id for doc_id, row in findings.items() if row[-1]
    }
    assert not any(
        operator in physical_plan(result) for operator in ("Python", "Arrow", "Pandas")
    )


def test_scan_handles_nulls_duplicates_and_long_texts(frame, secret_filter):
    value, before, after, path, _ = finding(600)
    line = before + value + after
    filler = "plain words " * 100_000
    rows = [
        (1, path, None),
        (2, None, ""),
        (None, path, line),
        (3, path, filler + line),
        *[(4, path, line)] * 2,
    ]
    docs = add_conflicting_columns(
        frame([*rows, (5, None, "0" * 200_000)], FILE_SCHEMA),
        "value start probability pos col",
    )
    result = scan_secrets(docs, secret_filter).select(
        "doc_id", "start", "length", "preview"
    )
    starts = {None: len(before), 3: len(filler + before), 4: len(before)}
    assert_rows(
        result,
        [(doc_id, start, 40, value[:4] + "…") for doc_id, start in starts.items()],
    )


def test_empty_input_yields_no_findings_and_fails_training(frame, secret_filter):
    assert scan_secrets(frame([], FILE_SCHEMA), secret_filter).isEmpty()
    with pytest.raises(ValueError, match="both true and false"):
        train_secret_filter(frame([], FINDING_SCHEMA))
