"""URL allow/block filtering by host and path, using an equi-join on short hash prefixes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tallyhouse.functions.columns import with_expensive_columns
from tallyhouse.llm.tables import ascii_lower
from tallyhouse.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the table for ``apply_url_rules`` from a short list of ``(verdict, host, path)``."""
    rule_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    fields = (
        col("rule")[i].alias(name) for i, name in enumerate(("verdict", "host", "path"))
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(explode(rule_array).alias("rule"))
        .select(*fields)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and may be of any size. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. Each URL is expanded
    into candidate combinations of host suffix and path prefix. These are joined to the rules on
    the first ``prefix_bytes`` of their SHA-256, then verified against the full digest.

    - The longest rule takes precedence, then the one with the longer host, then ``block``. If no
      rule matches, ``rule`` is null and the verdict is ``default``.
    - The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, ASCII-lowercased.
      The path follows up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    - Every row with a non-null id is evaluated on its own URL, including long and duplicate URLs.
    - Rules with no host or an unknown verdict are ignored. A rule with no path matches any path.
    """
    rules = _clean_rules(rules)
    urls = with_expensive_columns(
        pages.filter(col("page_id").isNotNull()).select("page_id", "url"),
        {"host": ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)},
    ).drop("url")
    expressions = _with_hash_prefix(
        _expand_url_expressions(urls, rules), "expression", "digest", prefix_bytes
    )
    hashed_rules = _with_hash_prefix(
        rules.select("rule", "precedence"), "rule", "rule_digest", prefix_bytes
    )
    # If this were a filter, the optimizer would add the full digest to the join key.
    match_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    best_matches = (
        lookup(
            expressions.drop("expression"),
            hashed_rules,
            "prefix",
            spread_by="page_id",
            how="inner",
        )
        .groupBy(*urls.columns)
        .agg(F.max(match_precedence).alias("winner"))
    )
    return urls.join(best_matches, urls.columns, "left").select(
        *urls.columns,
        col("winner.rule").alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)


def _clean_rules(rules: DataFrame) -> DataFrame:
    precedence = struct(
        F.length("rule").alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        "rule",
    )
    return (
        rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .select(
            "verdict",
            ascii_lower("host").alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .withColumn("rule", concat("host", "path"))
        .withColumn("precedence", precedence)
    )


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one row per ``expression`` (host suffix plus path prefix).

    Hosts are split at dots and paths after slashes, up to the maximum rule depth, which bounds
    the fan-out regardless of URL length. Paths are also truncated to the length of each rule
    path that doesn't end in a slash.
    """
    max_host_labels, max_path_depth, partial_path_lengths = rules.agg(
        F.max(size(split("host", r"\."))),
        F.max(regexp_count("path", lit("/"))),
        collect_set(when(~col("path").endswith("/"), F.length("path"))),
    ).first()
    path = col("path")
    host_suffixes = transform(
        sequence(lit(1), lit(max_host_labels or 1)),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    directory_prefixes = transform(
        sequence(lit(1), lit(max_path_depth or 1)),
        lambda depth: left(
            path, F.length(call_function("substring_index", path, lit("/"), depth)) + 1
        ),
    )
    partial_prefixes = transform(
        lit(partial_path_lengths).cast("array<int>"), lambda length: left(path, length)
    )
    return (
        urls.withColumn("suffix", explode(array_distinct(host_suffixes)))
        .withColumn("start", explode(array_union(directory_prefixes, partial_prefixes)))
        .select(*urls.columns, concat("suffix", "start").alias("expression"))
    )


def _with_hash_prefix(
    df: DataFrame, text_col: str, digest_col: str, prefix_bytes: int
) -> DataFrame:
    with_digest = df.withColumn(digest_col, unhex(sha2(text_col, 256)))
    return with_digest.withColumn(
        "prefix", F.hex(substring(digest_col, 1, prefix_bytes))
    )
