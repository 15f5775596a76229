import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import minhash, queries, tables
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.crowded_buckets import prune_skewed_buckets
from tallyhouse.llm.group_tiles import assign_tiles
from tallyhouse.llm.minhash import SimilaritySettings
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    find_connected_components,
    make_documents,
    brute_force_duplicate_groups,
    random_words,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of, table, disable_broadcast_joins


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize("shared", [80, 90, 98])
def test_sketches_estimate_high_similarity_without_false_negatives(shared):
    config = SimilaritySettings(shingle_words=1)
    texts = [
        " ".join(f"{n}-{w}" for w in range(size))
        for size in (100, shared)
        for n in range(500)
    ]
    signatures = minhash.compute_signatures(
        minhash.compute_shingle_sets(pa.array(texts), 1), config
    )
    distances = minhash.hamming_distances(
        *np.split(minhash.compute_odd_sketches(signatures, config), 2)
    )
    errors = config.estimate(distances) - shared / 100
    assert abs(errors.mean()) < 0.003 and errors.std() < 0.05 * np.sqrt(
        1 - shared / 100
    )
    assert distances.max() <= config.max_sketch_distance
    assert (
        np.equal(*np.split(minhash.compute_band_keys(signatures, config), 2))
        .any(axis=1)
        .all()
    )


def test_connected_components_of_chain_star_and_random_graphs_across_tasks():
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((700, n) for n in range(400, 700))]
    edges += [(5, 5), (-1, -2), (-2, -1)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    edges_df = table("a bigint, b bigint", [*edges, (None, 1)])
    components_df = connected_components(edges_df, links_per_task=150)
    assert_same_rows(
        rows_of(components_df), [pair for pair in roots.items() if pair[0] != pair[1]]
    )


def test_tiles_are_bounded_and_cover_each_probe_member_pair_once():
    rows = [(0, n, n % 5 == 0, 1.0) for n in range(300)] + [
        (1, 7, True, 1.0),
        (1, 8, False, 1.0),
    ]
    members_df = table("group bigint, doc_id bigint, seeks boolean, load double", rows)
    tiles = defaultdict(list)
    for tile, *member in rows_of(
        assign_tiles(members_df, 20), "tile", "doc_id", "seeks", "is_sought"
    ):
        tiles[tile].append(member)
    pairs = [
        (a[0], b[0])
        for tile in tiles.values()
        for a in tile
        for b in tile
        if a[1] and b[2]
    ]
    assert sorted(pairs) == sorted(
        (a[1], b[1]) for a in rows for b in rows if a[2] and a[0] == b[0]
    )
    assert max(map(len, tiles.values())) < 70


def test_skewed_bucket_pruning_keeps_only_possible_matches():
    boilerplate = [f"p{n}" for n in range(40)]
    unique_word_counts = {0: 10, 1: 11} | {n: 30 for n in range(2, 50)}
    texts = {
        n: boilerplate + [f"{n}-{w}" for w in range(count)]
        for n, count in unique_word_counts.items()
    }
    texts |= {50: texts[2], 51: texts[3]}
    rows = [(0, n, 3 if n == 51 else n, True) for n in texts] + [(1, 9, 9, True)]
    pruned_df = prune_skewed_buckets(
        table("group bigint, doc_id bigint, component bigint, seeks boolean", rows),
        table(
            "doc_id bigint, text string",
            [(n, " ".join(text)) for n, text in texts.items()],
        ),
        SimilaritySettings(shingle_words=1),
        max_seekers=10,
    )
    assert sorted(rows_of(pruned_df, "group", "doc_id")) == [
        (0, 0),
        (0, 2),
        (0, 50),
        (1, 9),
    ]


def test_groups_match_brute_force_for_skewed_buckets_chains_and_near_misses(
    monkeypatch,
):
    rng = random.Random(3)
    base = random_words(1, 120)
    boilerplate = random_words(2, 80)
    edit_chain = [random_words(3, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts = [apply_random_edits(base, rng.randint(1, 3), rng) for _ in range(120)] + [
        random_words(4, 50)
    ] * 100
    texts += [
        boilerplate + random_words(100 + n, rng.randint(6, 40)) for n in range(100)
    ] + edit_chain
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force_duplicate_groups(rows, 5)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 200

    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    with disable_broadcast_joins():
        groups_df = near_duplicate_groups(make_documents(rows), block_documents=16)
        assert_same_rows(rows_of(groups_df), expected)


def test_handles_edge_case_texts_and_pairs_exactly_at_threshold():
    words = [f"u{n}" for n in range(104)]
    long_words = random_words(5, 200_000)
    other_words = [f"v{n}" for n in range(104)]
    rows = [
        *enumerate(
            [None, None, "", " \n", "One two", "one\tTWO ", "one two two", "É", "é"]
        ),
        *enumerate(
            map(" ".join, [words, words[:84], other_words, other_words[:83]]), 10
        ),
        *enumerate(
            map(
                " ".join,
                [
                    long_words,
                    long_words[:190_000],
                    long_words[:100_000] + random_words(6, 100_000),
                ],
            ),
            20,
        ),
        *[(30, "said twice"), (30, "said twice"), (-31, "said twice")],
    ]
    documents_df = with_clashing_columns(make_documents([*rows, (None, "É")]))
    actual = rows_of(near_duplicate_groups(documents_df))
    assert_same_rows(actual, brute_force_duplicate_groups(rows, 5))
    assert {row[0]: row[2] for row in actual if not row[3]} == {
        5: 4,
        11: 10,
        21: 20,
        30: -31,
    }


def test_drop_near_duplicates_preserves_schema_on_empty_input():
    documents_df = with_clashing_columns(make_documents([]))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert (
        deduplicated_df.dtypes == documents_df.dtypes and rows_of(deduplicated_df) == []
    )


def test_sample_corpus_groups_match_brute_force(spark, corpus_folder):
    expected = brute_force_duplicate_groups(
        read_stored_rows(corpus_folder, "documents", "doc_id", "text"), 4
    )
    assert_same_rows(rows_of(queries.near_duplicates(spark, corpus_folder)), expected)
