import random

import pytest

from tallyhouse.llm import queries, statements
from tallyhouse.llm.licenses import LicenseTemplate, scan_licenses
from tests.llm.support import (
    connect_corpus_database,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of


def run_license_report(spark, tmp_path, rows):
    with_clashing_columns(make_documents(rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return rows_of(queries.license_report(spark, str(tmp_path)))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filters_retain_all_blocks_meeting_threshold(threshold):
    rng = random.Random(threshold)
    words = [f"w{n}" for n in range(40)]
    weights = [1 / (n + 2) for n in range(40)]
    phrases = [rng.choices(words, weights, k=rng.randint(1, 10)) for _ in range(11)]
    phrases.append(words[:10])
    texts = [rng.choices(words, weights, k=rng.randint(0, 60)) for _ in range(60)]

    expected = []
    for doc_id, text in enumerate(texts):
        for start in range(0, len(text), 10):
            for template_id, phrase in enumerate(phrases):
                containment = len(set(phrase) & set(text[start : start + 20])) / len(
                    set(phrase)
                )
                offsets = range(start, start + 10)
                match_offsets = [
                    p for p in offsets if text[p:][: len(phrase)] == phrase
                ]
                if containment >= threshold:
                    expected.append(
                        (doc_id, start, template_id, "x", containment, match_offsets)
                    )

    documents_df = make_documents(enumerate(map(" ".join, texts)))
    templates = [LicenseTemplate("x", " ".join(phrase)) for phrase in phrases]
    matches_df = scan_licenses(documents_df, templates, threshold).matches
    assert_same_rows(rows_of(matches_df.drop("text_hash")), expected)


def test_report_handles_exact_matches_fuzzy_matches_and_edge_case_rows(spark, tmp_path):
    reworded = (
        "Permission is hereby given, free of charge, to any person obtaining a copy\n"
        "of this software and associated documentation files"
    )
    rows = [
        (1, "Under the\nMIT_license; CC BY-NC or cc-by-nc. All rights reserved"),
        (2, reworded),
        (3, "the license under MIT"),
        (4, "under the mit licenseé, apache license version 20, under the MİT license"),
        (5, "x " * 300_000 + "Apache License, Version 2"),
        (6, None),
        (7, ""),
        (8, "cc by nc"),
        (8, "cc by nc"),
        (None, "cc by nc"),
    ]
    assert_same_rows(
        run_license_report(spark, tmp_path, rows),
        [
            (1, 14, 3, 0, 8, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
            (2, 20, 0, None, None, "", "mit", 18 / 19),
            (3, 4, 0, None, None, "", "mit", 1.0),
            (4, 12, 0, None, None, "", "mit", 1.0),
            (5, 300_004, 1, 300_000, 300_000, "apache-2", "apache-2", 1.0),
            (6, 0, 0, None, None, "", "", 0.0),
            (7, 0, 0, None, None, "", "", 0.0),
            *[(8, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0)] * 2,
        ],
    )


def test_rows_with_duplicate_ids_are_reported_independently(spark, tmp_path):
    rows = [
        (1, "cc by nc"),
        (1, "now under the MIT license"),
        (1, "no notice"),
        (1, None),
    ]
    assert_same_rows(
        run_license_report(spark, tmp_path, rows),
        [
            (1, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0),
            (1, 5, 1, 1, 1, "mit", "mit", 1.0),
            (1, 2, 0, None, None, "", "", 0.0),
            (1, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_handles_empty_input_and_rejects_templates_without_words(spark, tmp_path):
    assert run_license_report(spark, tmp_path, []) == []
    with pytest.raises(ValueError, match="need a word"):
        scan_licenses(make_documents([]), [LicenseTemplate("x", "...")])


def test_report_matches_reference_sql_and_uses_no_python_udfs(spark, corpus_folder):
    report_df = queries.license_report(spark, corpus_folder)
    expected = (
        connect_corpus_database(corpus_folder)
        .execute(statements.LICENSE_PHRASES_SQL)
        .fetchall()
    )
    assert_same_rows(rows_of(report_df.drop("labels", "score")), expected)
    assert not any(
        node in get_physical_plan(report_df)
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
