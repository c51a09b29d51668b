"""URL filtering by host and path allow/block rules, using a Bloom filter cascade.

A rule's *shape* is its host label count, path length and verdict. Truncating a URL to a shape gives the key of the only
rule of that shape that could match it. The cascade is exact over the keys of all input URLs, so pages are classified
map-side, without a join or a shuffle. If the cascade is too large to broadcast, the filter falls back to joining the
rules on those keys.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
    zip_with,
)

from tickloom.functions.columns import with_pushdown_barrier
from tickloom.llm.bloom_cascade import BloomCascade, CascadeTooLarge
from tickloom.llm.frames import derive
from tickloom.llm.joins import salted_join, lookup_join
from tickloom.llm.scratch import materialize_result

VERDICTS = ("allow", "block")

_MAX_RULE_SHAPES = 10_000
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    max_bytes: int = 64 << 20,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, highest-priority matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path runs from there
    to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    Each row of ``rules`` needs a ``host``, a ``path`` that is null, empty or starts with ``/``, and a ``verdict`` of
    ``allow`` or ``block``; invalid rules raise an error. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule (host plus path) takes precedence, with ties resolved in favor of
    ``block``, then the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    ``max_bytes`` limits the size of the broadcast cascade and does not affect the result. Above that limit a join is
    used instead, salted by ``page_id``, if present, to spread pages with the same URL across tasks.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )

    candidates = _build_candidate_rules(_collect_rule_shapes(rules))
    url_keys = parsed.select(with_pushdown_barrier(candidates).alias("all")).select(
        explode(transform("all", _rule_key))
    )
    rule_keys = rules.select(_rule_key(struct("*")).alias("key"))

    def build_columns(rule: Column) -> dict[str, Column]:
        return {
            "rule": rule["name"],
            "verdict": coalesce(rule["verdict"], lit(default)),
        }

    try:
        cascade = BloomCascade.build(rule_keys, url_keys, pages.count(), max_bytes)
    except CascadeTooLarge:
        best_rules = materialize_result(
            _select_best_rules(parsed, candidates, rule_keys)
        )
        salt_key = struct(
            *(name for name in ("page_id", "url") if name in pages.columns)
        )
        return lookup_join(
            parsed,
            concat("host", "path"),
            best_rules,
            lambda match: build_columns(match["best"]),
            spread=salt_key,
        )

    candidates_df = parsed.withColumn("rule", with_pushdown_barrier(candidates))
    match_flags = cascade.contains_each(transform("rule", _rule_key))
    best_rule = array_max(
        zip_with(
            "rule",
            match_flags,
            lambda rule, is_match: when(is_match, _rule_priority(rule)),
        )
    )
    return derive(candidates_df, best_rule, build_columns)


def _select_best_rules(
    parsed: DataFrame, candidates: Column, rule_keys: DataFrame
) -> DataFrame:
    """Return the ``best`` matching rule for each distinct ``address``, omitting addresses with no match."""
    candidates_df = (
        parsed.select("host", "path").distinct().withColumn("rule", explode(candidates))
    )
    matched_df = salted_join(
        candidates_df,
        _rule_key(col("rule")),
        rule_keys,
        "left_semi",
        spread=struct("host", "path"),
    )
    return matched_df.groupBy(concat("host", "path").alias("address")).agg(
        F.max(_rule_priority(col("rule"))).alias("best")
    )


def _rule_priority(rule: Column) -> Column:
    """Build a sortable struct with the rule's ``name`` and ``verdict``; the highest-priority rule compares greatest."""
    name = concat(rule["host"], rule["path"])
    sort_keys = [
        length(name).alias("length"),
        rule["verdict"].alias("verdict"),
        length(rule["host"]).alias("host"),
    ]
    return struct(*sort_keys, name.alias("name"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _rule_key(rule: Column) -> Column:
    return concat(rule["verdict"], lit(" "), rule["host"], rule["path"])


def _collect_rule_shapes(rules: DataFrame) -> Column:
    """Validate the rules and collect their distinct shapes into a constant array."""
    is_valid = (
        (length("host") > 0)
        & ~col("host").contains("/")
        & substring("path", 1, 1).isin("", "/")
    )
    is_valid = coalesce(is_valid & col("verdict").isin(*VERDICTS), lit(False))
    shape = struct(
        _count_host_labels(col("host")).alias("labels"),
        length("path").alias("length"),
        "verdict",
    )
    shapes = [
        row[0]
        for row in rules.select(when(is_valid, to_json(shape)))
        .distinct()
        .take(_MAX_RULE_SHAPES + 1)
    ]
    if None in shapes:
        raise ValueError(
            "Each rule needs a host without a slash, a path that starts with one or none, and a verdict"
        )
    if len(shapes) > _MAX_RULE_SHAPES:
        raise ValueError(
            f"The rules have more than {_MAX_RULE_SHAPES} combinations of host depth and path length"
        )
    return from_json(
        lit(f"[{','.join(shapes)}]"),
        "array<struct<labels: int, length: int, verdict: string>>",
    )


def _build_candidate_rules(shapes: Column) -> Column:
    """Build the rules that would match a URL, one for each shape that its host and path are long enough for."""

    def is_applicable(shape: Column) -> Column:
        return (shape["length"] <= length("path")) & (
            shape["labels"] <= _count_host_labels(col("host"))
        )

    def truncate_to_shape(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        path = left("path", shape["length"])
        return struct(
            host.alias("host"), path.alias("path"), shape["verdict"].alias("verdict")
        )

    return transform(F.filter(shapes, is_applicable), truncate_to_shape)
