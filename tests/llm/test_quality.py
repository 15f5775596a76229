import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import quality, queries
from tallyhouse.llm.boosted_trees import BoostingSettings, fit_forest
from tallyhouse.llm.quality import (
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import (
    make_documents,
    random_words,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan, rows_of, table


def make_high_quality_text(seed):
    return " ".join(random_words(seed, 30 + seed % 50)) + "."


def make_low_quality_text(seed):
    # Synthetic, symbol-heavy spam for testing.
    return "$$$ ".join(random_words(seed, 30 + seed % 50))


def make_labels_df(rows):
    return table(SCHEMAS["labels"], [(doc_id, label, 0) for doc_id, label in rows])


@pytest.fixture(scope="module")
def examples():
    documents_df = make_documents(
        (n, make_high_quality_text(n) if n % 3 else make_low_quality_text(n))
        for n in range(300)
    )
    return documents_df, make_labels_df((n, int(n % 3 > 0)) for n in range(300))


def test_text_statistics_match_hand_computed_values():
    text = "Go go go go!\nGo go go go!\n\né #1"
    row = compute_text_statistics(pa.array(["", "other words", text]))[2]
    actual = dict(zip(STATISTICS, row.tolist()))
    expected = {
        "bytes": 32,
        "upper_share": 2 / 32,
        "non_ascii_share": 2 / 32,
        "symbol_share": 1 / 32,
        "words": 10,
        "mean_word_bytes": 2.2,
        "distinct_word_share": 0.4,
        "top_word_share": 0.6,
        "repeated_trigram_share": 0.2,
        "lines": 3,
        "distinct_line_share": 2 / 3,
        "closed_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert (row == compute_text_statistics(pa.array([text]))).all()
    assert not compute_text_statistics(pa.array([""])).any()


def test_forest_learns_circular_boundary_and_matches_per_tree_traversal():
    rows = np.random.default_rng(0).uniform(-1, 1, (4000, 4)).astype(np.float32)
    labels = (rows[:, 0] ** 2 + rows[:, 2] ** 2 < 0.5).astype(float)
    forest = fit_forest(rows[:3000], labels[:3000], BoostingSettings(trees=60))
    probabilities = forest.probabilities(rows[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.95

    def predict_tree(row, features, thresholds, leaves, node=0):
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    margins = [
        sum(predict_tree(row, *tree) for tree in zip(*forest[1:]))
        for row in rows[3000:3030]
    ]
    assert probabilities[:30] == pytest.approx(
        1 / (1 + np.exp(-forest.prior - np.array(margins)))
    )


def test_edge_case_documents_are_scored_and_filtered_without_shuffle(examples):
    model = train_quality_model(*examples)
    rows = [
        (1, None),
        (2, ""),
        (3, make_high_quality_text(900)),
        (3, make_high_quality_text(900)),
        (None, make_high_quality_text(901)),
    ]
    rows += [(4, make_high_quality_text(902) + make_low_quality_text(903) * 20_000)]
    documents_df = with_clashing_columns(make_documents(rows))
    scores = [score for _, score in sorted(rows_of(score_quality(documents_df, model)))]
    assert len(scores) == 5 and 0 <= scores[0] == scores[1] <= 1
    assert scores[2] == scores[3] > 0.9 and scores[4] < 0.1

    filtered_df = filter_by_quality_score(documents_df.filter("text != ''"), model, 0.3)
    assert filtered_df.columns == documents_df.columns and rows_of(
        filtered_df, "doc_id"
    ) == [(3,), (3,)]
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_training_sample_is_bounded_and_independent_of_partitioning(
    examples, monkeypatch
):
    samples = []
    monkeypatch.setattr(quality, "fit_forest", lambda rows, *_: samples.append(rows))
    for num_partitions in (1, 5):
        train_quality_model(*(df.repartition(num_partitions) for df in examples), 100)
    assert 70 <= len(samples[0]) <= 100 and np.array_equal(*samples)


def test_scores_default_to_one_half_without_valid_labels():
    documents_df = make_documents([(1, "text")])
    model = train_quality_model(
        documents_df, make_labels_df([(1, None), (1, 7), (2, 1), (None, 0)])
    )
    assert rows_of(score_quality(documents_df, model)) == [(1, 0.5)]
    assert rows_of(score_quality(make_documents([]), model)) == []


def test_holdout_labels_are_predicted_without_leaking_into_training(
    spark, corpus_folder, tmp_path
):
    labels = dict(read_stored_rows(corpus_folder, "labels", "doc_id", "quality"))
    scored_rows = sorted(rows_of(queries.quality_scores(spark, corpus_folder)))
    holdout = {
        doc_id: predicted
        for doc_id, is_holdout, _, predicted in scored_rows
        if is_holdout
    }
    is_correct = [
        holdout[doc_id] == label
        for doc_id, label in labels.items()
        if doc_id in holdout
    ]
    assert np.mean(is_correct) >= 0.9

    flipped_labels = [
        (doc_id, label ^ (doc_id in holdout)) for doc_id, label in labels.items()
    ]
    make_labels_df(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_folder}/documents.parquet")
    assert sorted(rows_of(queries.quality_scores(spark, str(tmp_path)))) == scored_rows
