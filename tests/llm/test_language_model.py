import math
import zlib
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.llm import hidden_markov, queries, statements
from tallyhouse.llm.hidden_markov import (
    HmmParameters,
    add_expected_counts,
    log10_likelihoods,
    reestimate,
)
from tallyhouse.llm.language_model import ModelSettings, score_texts
from tests.llm.support import (
    connect_corpus_database,
    make_documents,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of, disable_broadcast_joins

SEQUENCES = [[0, 3, 1, 1, 2, 0, 3], [2], [1, 0], [3, 3, 2, 0, 1, 2]]
SMALL_SETTINGS = ModelSettings(states=3, iterations=1)


def random_model(states=3, symbols=4):
    rng = np.random.default_rng(0)
    shapes = (states, (states, states), (symbols, states))
    counts = HmmParameters(*(rng.uniform(0, 50, shape) for shape in shapes))
    return reestimate(counts, np.ones(symbols))


def compute_expected_counts(model, sequences):
    counts = HmmParameters(*map(np.zeros_like, model))
    add_expected_counts(counts, model, *pack_sequences(sequences))
    return counts


def pack_sequences(sequences):
    return np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )


def path_probabilities(model, sequence):
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[step] for step in pairwise(path))
        * math.prod(model.emission[pair] for pair in zip(sequence, path))
        for path in product(range(len(model.start)), repeat=len(sequence))
    }


@pytest.mark.parametrize("segment_length", [1, 2, 3, 1024])
def test_likelihoods_and_counts_equal_sums_over_all_state_paths(
    monkeypatch, segment_length
):
    monkeypatch.setattr(hidden_markov, "SEGMENT_LENGTH", segment_length)
    monkeypatch.setattr(hidden_markov, "_SYMBOLS_AT_ONCE", 10)
    model, likelihoods = random_model(), []
    expected = HmmParameters(*map(np.zeros_like, model))
    for sequence in SEQUENCES:
        paths = path_probabilities(model, sequence)
        likelihoods.append(sum(paths.values()))
        for path, probability in paths.items():
            posterior = probability / likelihoods[-1]
            expected.start[path[0]] += posterior
            for step in pairwise(path):
                expected.transition[step] += posterior
            np.add.at(expected.emission, (sequence, path), posterior)

    assert log10_likelihoods(model, *pack_sequences(SEQUENCES)) == pytest.approx(
        np.log10(likelihoods)
    )
    assert all(map(np.allclose, compute_expected_counts(model, SEQUENCES), expected))


def test_long_sequence_likelihood_does_not_underflow_or_depend_on_segmentation(
    monkeypatch,
):
    model = random_model()
    model = model._replace(emission=model.emission * 1e-14)
    packed = pack_sequences([np.random.default_rng(1).integers(4, size=20_000)])
    segmented_scores = log10_likelihoods(model, *packed)
    monkeypatch.setattr(hidden_markov, "SEGMENT_LENGTH", 20_000)
    assert segmented_scores == pytest.approx(
        log10_likelihoods(model, *packed), rel=1e-12
    )


def test_training_learns_alternating_symbol_classes():
    rng = np.random.default_rng(2)
    sequences = [np.arange(40) % 2 * 2 + rng.integers(2, size=40) for _ in range(50)]
    model = random_model(states=2)
    for _ in range(40):
        model = reestimate(compute_expected_counts(model, sequences), np.full(4, 0.01))
    score_per_symbol = log10_likelihoods(model, *pack_sequences(sequences)).sum() / 2000
    assert score_per_symbol == pytest.approx(math.log10(0.5), abs=0.01)


def test_counts_and_base_scores_match_hand_computed_values_for_edge_case_rows():
    rows = [(1, "A a\tb"), (1, "A a\tb"), (2, None), (3, "c")]
    rows += [(11, "a c Z É"), (12, " "), (None, "a")]
    is_training = when(col("doc_id") < 10, True)
    scored_df = score_texts(
        with_clashing_columns(make_documents(rows)), is_training, SMALL_SETTINGS
    )

    def compute_base_score(*counts):
        return sum(math.log10((count + 0.1) / 11.5) for count in counts)

    assert_same_rows(
        rows_of(scored_df.drop("score")),
        [
            *[(1, True, 4, 4, 11, compute_base_score(4, 4, 2, 4))] * 2,
            (2, True, 1, 1, 11, compute_base_score(4)),
            (3, True, 2, 2, 11, compute_base_score(1, 4)),
            (11, False, 5, 3, 11, compute_base_score(4, 1, 0, 0, 4)),
            (12, False, 1, 1, 11, compute_base_score(4)),
        ],
    )


def test_text_probabilities_sum_to_one():
    """Cover a word with its own symbol, a listed word, a joined word and an unseen word ("?")."""
    training_rows = [
        (-n, text) for n, text in enumerate(["a", "a", "a b", "b c", *[""] * 300], 1)
    ]
    texts = [
        " ".join(words) for size in range(6) for words in product("abc?", repeat=size)
    ]
    settings = ModelSettings(states=2, iterations=2, symbols=3, listed_words=9)
    with disable_broadcast_joins():
        documents_df = make_documents([*training_rows, *enumerate(texts)])
        scored_df = score_texts(documents_df, col("doc_id") < 0, settings).filter(
            "doc_id >= 0"
        )
        assert sum(
            10**score for (score,) in rows_of(scored_df, "score")
        ) == pytest.approx(1, abs=1e-3)


def test_scores_are_independent_of_partitioning_and_listed_words_and_handle_long_text():
    rows = [
        (n, " ".join(random_words(n, 300_000 if n == 0 else 40, 300)))
        for n in range(30)
    ]
    scored_dfs = [
        score_texts(
            make_documents(rows).repartition(num_partitions),
            lit(True),
            replace(SMALL_SETTINGS, symbols=100, listed_words=listed_words),
        )
        for num_partitions, listed_words in ((1, 0), (4, 250))
    ]
    assert_same_rows(*map(rows_of, scored_dfs))
    assert rows_of(scored_dfs[0].filter("doc_id = 0"), "n_tokens") == [(300_001,)]


def test_handles_empty_training_set_and_empty_input():
    ((*counts, base_score, score),) = rows_of(
        score_texts(make_documents([(1, "a b")]), lit(False), SMALL_SETTINGS)
    )
    assert (
        counts == [1, False, 3, 0, 0]
        and base_score == pytest.approx(0)
        and math.isfinite(score)
    )
    assert rows_of(score_texts(make_documents([]), lit(True), SMALL_SETTINGS)) == []


def test_model_outperforms_sql_unigram_baseline_on_held_out_texts(spark, corpus_folder):
    scored = rows_of(queries.language_model_scores(spark, corpus_folder))
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 10 == 0) for row in scored)
    connection = connect_corpus_database(corpus_folder)
    connection.register(
        "training_ids", pa.table({"id": [row[0] for row in scored if not row[1]]})
    )
    expected = connection.execute(statements.UNIGRAM_SCORES_SQL).fetchall()
    assert_same_rows([(row[0], *row[2:6]) for row in scored], expected)
    base_total, model_total = np.sum([row[5:] for row in scored if row[1]], axis=0)
    assert base_total < model_total < 0
