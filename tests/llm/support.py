"""Small synthetic corpora and simple reference implementations of the operators."""

import random
import re
from itertools import combinations

import duckdb
import pyarrow.parquet as pq

from tallyhouse.llm.tables import SCHEMAS
from tests.support import table

# Column names that the operators use internally.
CLASHING_NAMES = (
    "size, shard, score, label, words, tokens, row, key, digest, first, root, group, pieces, "
    "copies, document, host, path, rule, content, payload, block, id, copy"
).split(", ")


def random_words(seed, length, vocab_size=5000):
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def make_documents(rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    columns = ("doc_id", "text", "source")
    return table(SCHEMAS["documents"], [dict(zip(columns, row)) for row in rows])


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def read_stored_rows(folder, table_name, *columns):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def connect_corpus_database(folder):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def extract_shingles(text, size):
    words = split_words(text)
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_duplicate_groups(rows, shingle_size):
    """Return ``(doc_id, n_shingles, component_id, kept)`` rows at a Jaccard threshold of 0.8."""
    doc_shingles = [
        (doc_id, extract_shingles(text, shingle_size)) for doc_id, text in rows
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(doc_shingles, 2)
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)) > 0
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    roots = find_connected_components({doc_id for doc_id, _ in rows}, edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]
