"""Tests that trie-based deduplication matches dictionary grouping regardless of the memory limit."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from caseloom.llm.patricia import PatriciaTrie
from tests.helpers import assert_rows
from tests.llm.texts import DOC_SCHEMA, add_conflicting_columns

LONG_TEXT = "long " * 400_000
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "ab",
    "a",
    "\0",
    "é",
    "e\u0301",
    LONG_TEXT,
    LONG_TEXT + "!",
    LONG_TEXT,
    *["hot"] * 200,
]
ROWS = [*enumerate(TEXTS, -3), (7, "twice"), (7, "twice"), (None, "a"), (None, "alone")]
ROWS += [(-(2**63), "x"), (2**63 - 1, "x")]


@given(
    st.lists(
        st.tuples(
            st.text("ab\0", max_size=6).map(str.encode), st.none() | st.integers()
        )
    )
)
def test_trie_matches_dict_grouping(entries):
    trie = PatriciaTrie()
    ids_by_key = defaultdict(list)
    for key, doc_id in entries:
        trie.insert(key, doc_id)
        ids_by_key[key].append(doc_id)
    expected = [
        (key, min(set(doc_ids) - {None}, default=None), len(doc_ids))
        for key, doc_ids in ids_by_key.items()
    ]
    assert sorted(trie.spill()) == sorted(expected) and trie.size == 0


def test_trie_compresses_prefixes_and_spills_largest_subtree_first():
    trie = PatriciaTrie()
    for key in (b"a" * 10_000 + b"1", b"a" * 10_000 + b"2", b"b"):
        trie.insert(key, 1)
    assert trie.size < 15_000
    assert sorted(key[-1:] for key, _, _ in trie.spill(down_to=1000)) == [b"1", b"2"]
    assert list(trie.spill()) == [(b"b", 1, 1)]


@pytest.mark.parametrize(
    "keep, choose, trie_bytes", [("smallest", min, 1 << 26), ("largest", max, 1)]
)
def test_finds_duplicate_groups_in_edge_case_rows(frame, keep, choose, trie_bytes):
    expected = []
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(set(group_ids) - {None}, default=None)
        expected.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id,
                sha256((text or "").encode()).hexdigest(),
            )
        )
    docs = add_conflicting_columns(
        frame(ROWS, DOC_SCHEMA).repartition(3), "owner length hash keep_id kept"
    )
    assert_rows(find_exact_duplicates(docs, keep, trie_bytes), expected)


def test_dedup_keeps_one_complete_row_per_text(frame):
    rows = [
        (2, "a", "x"),
        (1, "a", "z"),
        (1, "a", "y"),
        (3, None, None),
        (4, "", "w"),
        *[(None, "b", "v")] * 2,
    ]
    docs = add_conflicting_columns(
        frame([*rows, (9, "c", "u")], f"{DOC_SCHEMA}, row string"),
        "text_sha256 keep_id",
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(1, "a", "y"), (3, None, None), (None, "b", "v"), (9, "c", "u")],
    )


def test_empty_input_has_no_duplicate_groups(frame):
    assert find_exact_duplicates(frame([], DOC_SCHEMA)).isEmpty()
