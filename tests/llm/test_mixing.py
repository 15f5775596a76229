import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.errors import InputError
from tallyhouse.llm import queries
from tallyhouse.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tallyhouse.llm.mixing import MixRecipe, mix_documents, number_copies, plan_mix
from tests.llm.support import make_documents, with_clashing_columns
from tests.support import assert_same_rows, rows_of


def make_corpus(**documents_per_source):
    rng = random.Random(1)
    sources = [
        name for name, count in documents_per_source.items() for _ in range(count)
    ]
    return [
        (n, "word " * rng.randint(1, 200), source) for n, source in enumerate(sources)
    ]


def collect_source_totals(plan_df):
    totals_df = plan_df.groupBy("source", "target").sum("taken")
    return {source: (target, sampled) for source, target, sampled in rows_of(totals_df)}


@settings(deadline=None, database=None)
@given(
    st.integers(0, 60),
    st.lists(st.tuples(st.integers(0, 15), st.integers(0, 25)), max_size=6),
)
def test_apportionment_matches_sequential_allocation(seats, parties):
    allocated = [0] * len(parties)
    for _ in range(seats):
        quotients = [
            (Fraction(votes, 2 * allocated[n] + 1), -n)
            for n, (votes, cap) in enumerate(parties)
            if votes and allocated[n] < cap
        ]
        if quotients:
            allocated[-max(quotients)[1]] += 1
    votes, caps = np.array(parties, np.int64).reshape(-1, 2).T
    assert allocate_sainte_lague(seats, votes, caps).tolist() == allocated


def test_apportionment_handles_large_seat_counts():
    seats = allocate_sainte_lague(
        6 * 10**12 + 1, np.array([3.0, 1.0, 2.0]), np.full(3, 10**13)
    )
    assert seats.tolist() == [3 * 10**12 + 1, 10**12, 2 * 10**12]


def test_excess_is_redistributed_until_all_shares_are_within_caps():
    shares = allocate_capped_shares(
        120, np.array([3.0, 1, 2, 0]), np.array([10, 500, 50, 99])
    )
    assert shares.tolist() == [10, 60, 50, 0]


def test_source_and_shard_totals_approximate_targets():
    recipe = MixRecipe({"hot": 1, "mid": 1, "tiny": 5}, volume=0.8, shard_documents=400)
    plan_df = plan_mix(
        make_documents(make_corpus(hot=1500, mid=600, tiny=9, unlisted=30)), recipe
    )
    totals = collect_source_totals(plan_df)
    assert totals["unlisted"] == (0, 0) and totals["hot"][0] == totals["mid"][0]
    assert all(
        sampled == pytest.approx(target, rel=0.01)
        for target, sampled in totals.values()
    )
    assert plan_df.filter("taken < 0 OR taken > 2 * size").isEmpty()

    shard_totals_df = (
        plan_df.filter("source = 'hot'").groupBy("shard").sum("taken", "size")
    )
    rates = [sampled / size for _, sampled, size in rows_of(shard_totals_df)]
    assert len(rates) == 6 and max(rates) - min(rates) < 0.01
    assert plan_df.filter("taken % size != 0").count() <= 2 * 3 * 6


def test_mix_depends_on_seed_but_not_partitioning():
    documents_df = make_documents(make_corpus(a=200, b=100))
    recipe = MixRecipe({"a": 1, "b": 1}, volume=0.5)
    baseline = sorted(rows_of(plan_mix(documents_df, recipe)))
    assert sorted(rows_of(plan_mix(documents_df.repartition(7), recipe))) == baseline
    assert sorted(rows_of(plan_mix(documents_df, replace(recipe, seed=1)))) != baseline


def test_plan_handles_edge_case_rows_and_source_ordering():
    rows = [
        (1, "a\tb\nc\u00a0d", "a"),
        (2, "x " * 30, "B"),
        (3, "y " * 20, None),
        (3, "y " * 20, None),
        (4, None, "B"),
        (5, " \r\n", "é"),
        (None, "lost", "a"),
    ]
    plan_df = plan_mix(with_clashing_columns(make_documents(rows)), queries.MIX_RECIPE)
    assert_same_rows(
        rows_of(plan_df, "doc_id", "size", "source_size", "target"),
        [(1, 3, 3, 6.0), (2, 30, 30, 51.75), *[(3, 20, 40, 51.75)] * 2]
        + [(4, 0, 30, 51.75), (5, 0, 0, 0.0)],
    )
    assert collect_source_totals(plan_df) == {
        "a": (6, 6),
        "B": (51.75, 52),
        None: (51.75, 52),
        "é": (0, 0),
    }


def test_long_document_is_partially_sampled():
    plan_df = plan_mix(make_documents([(1, "w " * 1_000_000, "a")]), queries.MIX_RECIPE)
    assert rows_of(plan_df, "size", "taken") == [
        (1_000_000, pytest.approx(1_500_000, abs=512))
    ]


def test_mix_preserves_whole_documents_and_schema():
    rows = [(n, f"text of {n}", "often" if n < 10 else "seldom") for n in range(110)]
    documents_df = with_clashing_columns(make_documents(rows))
    mixed_df = mix_documents(
        documents_df, MixRecipe({"often": 9, "seldom": 1}, volume=0.5)
    )
    assert mixed_df.dtypes == documents_df.dtypes
    sampled_rows = rows_of(mixed_df, "doc_id", "text", "source")
    assert set(sampled_rows) <= set(rows)
    assert Counter(source for _, _, source in sampled_rows) == {
        "often": 20,
        "seldom": 35,
    }


def test_copies_are_numbered_across_partitions():
    long_text = "long " * 1_000_000
    counts = {(1, "once"): 1, (2, "often"): 500, (2, "same id"): 2, (3, long_text): 2}
    rows = [row for row, count in counts.items() for _ in range(count)]
    documents_df = make_documents(
        [*rows, (4, None), (4, ""), (None, "no id")]
    ).repartition(5)
    assert_same_rows(
        rows_of(number_copies(with_clashing_columns(documents_df))),
        [
            (*row, copy)
            for row, count in (counts | {(4, ""): 2}).items()
            for copy in range(count)
        ],
    )
    assert rows_of(number_copies(make_documents([]))) == []


def test_handles_empty_input_and_rejects_negative_weights():
    assert rows_of(mix_documents(make_documents([]), queries.MIX_RECIPE)) == []
    with pytest.raises(InputError, match="weight"):
        plan_mix(make_documents([(1, "a", "s")]), MixRecipe({"s": -1}))


def test_sample_corpus_is_upsampled_to_target_volume(spark, corpus_folder):
    plan_df = queries.source_mix(spark, corpus_folder)
    totals = collect_source_totals(plan_df).values()
    total_words = sum(size for (size,) in rows_of(plan_df, "size"))
    assert sum(target for target, _ in totals) == pytest.approx(1.5 * total_words)
    assert all(
        sampled == pytest.approx(target, rel=0.005) for target, sampled in totals
    )
