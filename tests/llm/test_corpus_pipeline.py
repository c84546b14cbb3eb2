"""Tests that each pipeline stage drops the expected rows and passes only the rest downstream."""

import pytest

import corpus_pipeline
from tests.helpers import write_parquet
from tests.llm.texts import (
    replace_random_words,
    generate_words,
    add_conflicting_columns,
    tokenize,
)

SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = " ".join(generate_words(99, 30))
CLEAN_ROWS = [
    (n, " ".join(generate_words(n, 300)), "xx", f"source{n % 2}") for n in range(6)
]
CLEAN_ROWS += [
    (None, " ".join(generate_words(6, 300)), None, None),
    (7, " ".join(generate_words(7, 40_000)), "xx", "source0"),
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [
        (10, None, "xx", "source0"),
        (11, "", None, None),
        (12, "1 2 3", "xx", "source1"),
    ],
    "exact_dedup": [(13, *CLEAN_ROWS[0][1:]), CLEAN_ROWS[1]],
    "near_dedup": [
        (
            14,
            " ".join(replace_random_words(generate_words(2, 300), 0, 3)),
            "xx",
            "source1",
        )
    ],
    "decontaminate": [
        (15, f"{' '.join(generate_words(15, 200))} {BENCHMARK_ITEM}", "xx", "source1")
    ],
}
ROWS = CLEAN_ROWS + [row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows]


@pytest.fixture
def tables(tmp_path):
    write_parquet(
        tmp_path / "benchmark.parquet", item_id=[1, None], text=[BENCHMARK_ITEM, None]
    )
    return str(tmp_path)


def test_stages_drop_expected_rows_and_mix_remaining_docs(
    spark, frame, tables, monkeypatch
):
    docs = add_conflicting_columns(
        frame(ROWS, SCHEMA), "score kept component_id leaks size row"
    )
    docs.write.parquet(f"{tables}/documents.parquet")
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(
                (docs.columns, [tuple(row[:4]) for row in docs.collect()])
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    blocks = corpus_pipeline.run(spark, tables).collect()

    remaining_rows = list(ROWS)
    for (name, _), (columns, rows) in zip(
        corpus_pipeline.STAGES, stage_inputs, strict=True
    ):
        assert columns == docs.columns and sorted(rows, key=repr) == sorted(
            remaining_rows, key=repr
        ), name
        for row in DROPPED_ROWS_BY_STAGE.get(name, []):
            remaining_rows.remove(row)
    assert {doc_id for block in blocks for doc_id in block.doc_ids} == {
        row[0] for row in CLEAN_ROWS
    }
    n_output_tokens = sum(len(tokenize(block.text)) for block in blocks)
    n_input_tokens = sum(len(tokenize(row[1])) for row in CLEAN_ROWS)
    assert n_output_tokens == pytest.approx(1.5 * n_input_tokens, abs=2)


def test_empty_corpus_returns_empty_result(spark, frame, tables):
    frame([], SCHEMA).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).isEmpty()
