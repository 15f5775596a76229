import math

import numpy as np
import pytest

from tallyhouse.llm import queries, statements
from tallyhouse.llm.collision_search import (
    ProjectionIndex,
    collision_threshold,
    nearest_by_cosine,
)
from tallyhouse.llm.exact_search import quantize, top_inner_products
from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.llm.vector_tiles import TileSettings
from tests.llm.support import (
    connect_corpus_database,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of, table

SMALL_TILES = TileSettings(shard_rows=40, query_rows=7, fan_in=2)
INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf]),
    (None, [9.0]),
]


def make_embeddings_df(rows):
    return table(SCHEMAS["embeddings"], rows)


def random_vectors(count, dim):
    return np.random.default_rng(dim).standard_normal((count, dim)).astype(np.float32)


def exact_top_k(scores, query_ids, k):
    return [
        (query_id, rank, neighbour_id, scores[query_id, neighbour_id].item())
        for query_id in query_ids
        for rank, neighbour_id in enumerate(
            [
                n
                for n in np.argsort(-scores[query_id], kind="stable").tolist()
                if n != query_id
            ][:k],
            1,
        )
    ]


def cosine_similarity_matrix(matrix):
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


def compute_recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_exact_search_matches_brute_force_across_tiles_and_merges():
    matrix = np.sign(random_vectors(300, 6))
    vectors_df = quantize(make_embeddings_df(enumerate(matrix.tolist())), 2)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 15 = 0"), vectors_df, 10, SMALL_TILES
    )
    scores = (4 * matrix @ matrix.T).astype(int)
    assert_same_rows(rows_of(result_df), exact_top_k(scores, range(0, 300, 15), 10))


def test_exact_search_returns_double_scores_for_float_vectors():
    vectors_df = make_embeddings_df(
        [(1, [0.5, 1.0]), (2, [0.5, -1.0]), (3, [2.0, -1.0])]
    )
    result_df = top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df)
    assert rows_of(result_df) == [(1, 1, 3, 0.0), (1, 2, 2, -0.75)]


def test_exact_search_handles_edge_case_vectors():
    valid_rows = [
        (0, [1.0, 1.0]),
        (1, [-0.001]),
        (2, []),
        (3, [2.0, 0.0, 5.0]),
        (3, [2.0, 0.0, 5.0]),
    ]
    vectors_df = quantize(
        with_clashing_columns(make_embeddings_df(valid_rows + INVALID_EMBEDDINGS)), 10
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (0, 90, 92)"), vectors_df
    )
    assert rows_of(result_df) == [(0, 1, 3, 200), (0, 2, 2, 0), (0, 3, 1, -10)]


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow():
    large = 2**29 + 1
    schema = "vec_id bigint, embedding array<bigint>"
    query_df = table(schema, [(0, [large, 1])])
    near_tie_df = top_inner_products(
        query_df, table(schema, [(1, [large, 0]), (2, [large, 1])])
    )
    assert rows_of(near_tie_df, "vec_id", "score") == [(2, large**2 + 1), (1, large**2)]
    saturated_df = top_inner_products(
        query_df, table(schema, [(1, [2**62, 0]), (2, [-(2**62), 0])])
    )
    assert rows_of(saturated_df, "score") == [(2**63 - 1,), (1 - 2**63,)]


@pytest.mark.parametrize("width", [2, 24, 200])
def test_collision_search_reaches_90_percent_recall_with_exact_scores(width):
    matrix = random_vectors(1500, width)
    vectors_df = make_embeddings_df(enumerate(matrix.tolist()))
    similarities = cosine_similarity_matrix(matrix)
    tiling = TileSettings(shard_rows=800, query_rows=60)
    actual = rows_of(
        nearest_by_cosine(
            vectors_df.filter("vec_id % 15 = 0"), vectors_df, tiling=tiling
        )
    )
    assert (
        compute_recall(actual, exact_top_k(similarities, range(0, 1500, 15), 5)) >= 0.9
    )
    assert [row[3] for row in actual] == pytest.approx(
        [similarities[row[::2]] for row in actual], 1e-12
    )


def test_distant_vectors_stay_below_collision_threshold():
    matrix = random_vectors(2000, 32)
    matrix[1] = matrix[0] + 0.05
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    index = ProjectionIndex(unit_vectors, 96, seed=0)
    collision_counter = index.collisions(unit_vectors[0])
    collision_counter.widen(0.1)
    counts = collision_counter.widen(0.3)
    assert np.flatnonzero(counts >= collision_threshold(96, 0.05)).tolist() == [0, 1]
    assert (counts == index.collisions(unit_vectors[0]).widen(0.3)).all()


def test_collision_search_returns_all_valid_candidates_when_fewer_than_k():
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [3e38, 0.0]),
        (4, [2.0]),
        (4, [2.0]),
        (5, [-1.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(
        make_embeddings_df([*valid_rows, (1, [0.0, 0.0]), (2, []), *INVALID_EMBEDDINGS])
    )
    result_df = nearest_by_cosine(
        vectors_df.filter("vec_id IN (0, 1, 2, 91)"), vectors_df
    )
    assert rows_of(result_df) == [(0, 1, 4, 1.0), (0, 2, 7, 1.0), (0, 3, 5, -1.0)]


def test_collision_search_breaks_ties_by_smallest_id():
    vectors_df = make_embeddings_df((n, [0.3, -0.7, 0.1]) for n in range(200))
    result_df = nearest_by_cosine(
        vectors_df.filter("vec_id = 2"), vectors_df, tiling=SMALL_TILES
    )
    assert rows_of(result_df, "vec_id") == [(0,), (1,), (3,), (4,), (5,)]


@pytest.mark.parametrize("search", [top_inner_products, nearest_by_cosine])
def test_search_returns_no_rows_without_queries_or_candidates(search):
    empty_df = make_embeddings_df([])
    single_df = make_embeddings_df([(1, [1.0])])
    assert [
        rows_of(search(*inputs))
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [[]] * 3


def test_exact_neighbours_match_reference_sql(spark, corpus_folder):
    result_df = queries.exact_neighbours(spark, corpus_folder)
    expected = (
        connect_corpus_database(corpus_folder)
        .execute(statements.EXACT_NEIGHBOURS_SQL)
        .fetchall()
    )
    assert_same_rows(rows_of(result_df), expected)
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_approximate_neighbours_meet_recall_target_on_sample_corpus(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    embeddings = sorted(read_stored_rows(data_dir, "embeddings", "vec_id", "embedding"))
    expected = exact_top_k(
        cosine_similarity_matrix(np.array([v for _, v in embeddings])),
        range(0, len(embeddings), 50),
        5,
    )
    assert (
        compute_recall(
            rows_of(queries.approximate_neighbours(spark, data_dir)), expected
        )
        >= 0.9
    )
