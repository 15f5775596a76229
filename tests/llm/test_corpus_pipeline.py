from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.tables import SCHEMAS, read_corpus_table
from tallyhouse.scratch import materialize
from tests.llm.support import (
    make_documents,
    brute_force_duplicate_groups,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import rows_of, table


def run_pipeline(spark, folder, rows):
    with_clashing_columns(make_documents(rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(SCHEMAS["labels"], []).write.parquet(f"{folder}/labels.parquet")
    return sorted(
        rows_of(corpus_pipeline.run(spark, str(folder)), "doc_id", "copy", "lossless")
    )


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus_folder):
    stage_dfs = [read_corpus_table(spark, corpus_folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_folder), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduped, mixed = (
        rows_of(df, "doc_id", "text") for df in stage_dfs[:-1]
    )
    assert set(raw) > set(filtered) > set(deduped) > set(mixed)

    labels = read_stored_rows(corpus_folder, "labels", "doc_id", "quality")
    retained_ids = {doc_id for doc_id, _ in filtered}
    outcomes = Counter((label, doc_id in retained_ids) for doc_id, label in labels)
    assert (
        outcomes[1, True] > 50 * outcomes[1, False]
        and outcomes[0, False] > outcomes[0, True]
    )

    assert set(dict(deduped)) == {
        row[0] for row in brute_force_duplicate_groups(filtered, 5) if row[3]
    }
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows) for rows in (deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)

    encoded = rows_of(stage_dfs[-1], "doc_id", "lossless", "pieces")
    assert Counter(row[0] for row in encoded if row[1]) == Counter(
        row[0] for row in mixed
    )
    assert len({tuple(row[2]) for row in encoded}) > 0.99 * len(mixed)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [(1, None, None), (2, "", "a"), (None, "no id", "a"), (3, "same text", None)]
    rows += [
        (4, "Same  text", "b"),
        *[(5, "listed twice", "b")] * 2,
        (6, "long " * 200_000, "c"),
    ]
    copies = {3: 2, 5: 4, 6: 1}
    expected = [
        (doc_id, copy, True)
        for doc_id, count in copies.items()
        for copy in range(count)
    ]
    assert run_pipeline(spark, tmp_path, rows) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
