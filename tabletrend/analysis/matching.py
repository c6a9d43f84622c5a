"""Match last season's units to this season's, handling renamed, moved, merged and split departments.

Matching rules run from highest to lowest confidence, and each step only considers units that are still
unmatched. All matching is done within a site, which has one page's worth of units per season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from tabletrend.functions.names import alphanumeric_name
from tabletrend.schemas import LABELS
from tabletrend.session import materialize

MIN_NAME_SIMILARITY = 0.5
# Korean suffixes that only denote the unit type: department, school, major, and field of study.
_UNIT_SUFFIX_PATTERN = r"(?<=.)(?:학과|학부|전공|계열)\z"
# Match keys in priority order. "name" is the major's letters and digits; "stem" is that without the type suffix.
_EXACT_MATCH_STEPS = (
    ("same", LABELS),
    ("respelled", ("track", "college", "name")),
    ("moved", ("track", "name")),
    ("renamed", ("track", "college", "stem")),
    ("moved", ("name",)),
)
# Blocking keys for fuzzy matching on stems, in priority order.
_FUZZY_BLOCKING_KEYS = (("site", "track"), ("site",))
# Three Latin letters or digits carry about as much information as a Korean syllable, so they form one token.
_SYMBOL_PATTERN = r"[a-z0-9]{1,3}|."
_DETAIL_COLUMNS = (*LABELS, "occurrence", "ratio")


def _split_unit_by_season() -> tuple[Column, Column]:
    """Split ``unit`` into last-season and this-season columns, each null for rows from the other season."""
    return when(~col("is_current"), col("unit")), when(col("is_current"), col("unit"))


def _match_on_keys(units: DataFrame, relation: str, keys: Sequence[str]) -> DataFrame:
    """Match still-unmatched units on ``keys``, pairing the n-th occurrence in one season with the n-th in the other."""
    partition_cols = ("site", "match", *keys)
    row_num = row_number().over(
        Window.partitionBy(*partition_cols, "is_current").orderBy("row_order", "unit")
    )
    is_pair = count("*").over(Window.partitionBy(*partition_cols, "turn")) == 2
    new_match = struct(
        lit(relation).alias("relation"), to_json(struct(*keys, "turn")).alias("key")
    )
    return (
        units.withColumn("turn", row_num)
        .withColumn("match", coalesce("match", when(is_pair, new_match)))
        .drop("turn")
    )


def _with_exact_matches(units: DataFrame) -> DataFrame:
    """Add a ``match`` column that is equal for both units of a matched pair and null for unmatched units."""
    normalized = units.withColumn("name", alphanumeric_name("major"))
    normalized = normalized.withColumn(
        "name", coalesce(nullif("name", lit("")), "major")
    )
    match_results = normalized.repartition("site").withColumns(
        {
            "stem": regexp_replace("name", _UNIT_SUFFIX_PATTERN, ""),
            "unit": struct(*LABELS, "occurrence", col("ratio_value").alias("ratio")),
            "match": lit(None).cast("struct<relation: string, key: string>"),
        }
    )
    for relation, keys in _EXACT_MATCH_STEPS:
        match_results = _match_on_keys(match_results, relation, keys)
    return match_results


def _build_exact_links(match_results: DataFrame) -> DataFrame:
    last_unit, this_unit = _split_unit_by_season()
    return (
        match_results.filter(col("match").isNotNull())
        .groupBy("site", "match")
        .agg(F.max(last_unit).alias("last"), F.max(this_unit).alias("this"))
        .select("site", "last", "this", "match.relation", lit(1.0).alias("similarity"))
    )


def _with_ngrams(units: DataFrame) -> DataFrame:
    """Tokenize each stem and add its bigrams as ``pairs`` and its unigrams plus bigrams as ``grams``."""
    tokens = regexp_extract_all("stem", lit(_SYMBOL_PATTERN), 0)
    starts = sequence(lit(1), greatest(size("symbols") - 1, lit(1)))
    bigrams = array_distinct(
        transform(starts, lambda start: array_join(F.slice("symbols", start, 2), ""))
    )
    tokenized = units.withColumn("symbols", tokens).withColumn("pairs", bigrams)
    return tokenized.withColumn("grams", array_union("symbols", "pairs"))


def _build_fuzzy_links(
    unmatched: DataFrame, blocking_keys: Sequence[str], min_similarity: float
) -> DataFrame:
    """Link each unit to its best match in the other season, by cosine similarity of their stems' n-grams.

    Candidate pairs are generated by joining on a shared bigram. The n-th occurrence of a repeated major is only
    compared with other n-th occurrences. Several old units linked to one new unit are labelled ``merged``, and several
    new units linked to one old unit are labelled ``split``.
    """
    row_num = row_number().over(
        Window.partitionBy(*blocking_keys, "is_current", "name").orderBy(
            "row_order", "unit"
        )
    )
    units = _with_ngrams(unmatched.withColumn("turn", row_num)).withColumn(
        "pair", explode("pairs")
    )
    join_keys = [*blocking_keys, "turn", "pair"]

    def select_side(side: str, df: DataFrame) -> DataFrame:
        return df.select(
            *join_keys, col("unit").alias(side), col("grams").alias(f"{side}_grams")
        )

    def is_best_match(side: str, other_side: str) -> Column:
        same_college = col("last.college") == col("this.college")
        rank_window = Window.partitionBy("site", side).orderBy(
            desc("similarity"), same_college.desc(), other_side
        )
        return row_number().over(rank_window) == 1

    def count_links(side: str) -> Column:
        return count("*").over(Window.partitionBy("site", side))

    overlap = size(array_intersect("last_grams", "this_grams"))
    links = (
        select_side("last", units.filter(~col("is_current")))
        .join(select_side("this", units.filter("is_current")), join_keys)
        .withColumn(
            "similarity",
            overlap / sqrt(size("last_grams").cast("double") * size("this_grams")),
        )
        .filter(col("similarity") >= min_similarity)
        .select("site", "last", "this", "similarity")
        .repartition("site")
        .distinct()
        .withColumn(
            "chosen", is_best_match("last", "this") | is_best_match("this", "last")
        )
        .filter("chosen")
    )
    relation = (
        when(count_links("this") > 1, "merged")
        .when(count_links("last") > 1, "split")
        .otherwise("renamed")
    )
    return links.select(
        "site", "last", "this", relation.alias("relation"), "similarity"
    )


def _exclude_linked_units(unmatched: DataFrame, links: DataFrame) -> DataFrame:
    unit_by_season = create_map(lit(False), "last", lit(True), "this")
    linked = links.select("site", explode(unit_by_season).alias("is_current", "unit"))
    return unmatched.join(linked, ["site", "is_current", "unit"], "anti")


def _build_unmatched_links(unmatched: DataFrame) -> DataFrame:
    last_unit, this_unit = _split_unit_by_season()
    relation = when(col("is_current"), "opened").otherwise("closed")
    return unmatched.select(
        "site",
        last_unit.alias("last"),
        this_unit.alias("this"),
        relation.alias("relation"),
    )


def match_units(
    units: DataFrame, min_similarity: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Link units across seasons, given the output of :func:`tabletrend.analysis.seasons.build_season_units`.

    Each link has the ``last_`` and ``this_`` labels, occurrence and ratio, the stems' ``similarity`` from 0
    to 1, and a ``relation``: ``same``, ``respelled``, ``moved`` (to another college or track), ``renamed``,
    ``merged`` or ``split``. The last three may also involve a move, flagged by ``is_moved``. An unmatched unit
    gets its own row, labelled ``closed`` or ``opened``.
    """
    match_results = materialize(_with_exact_matches(units))
    links = _build_exact_links(match_results)
    unmatched = match_results.filter(col("match").isNull())
    for blocking_keys in _FUZZY_BLOCKING_KEYS:
        fuzzy_links = materialize(
            _build_fuzzy_links(unmatched, blocking_keys, min_similarity)
        )
        links = links.unionByName(fuzzy_links)
        unmatched = _exclude_linked_units(unmatched, fuzzy_links)
    links = links.unionByName(
        _build_unmatched_links(unmatched), allowMissingColumns=True
    )
    is_moved = (col("last.track") != col("this.track")) | (
        col("last.college") != col("this.college")
    )
    detail_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in ("last", "this")
        for name in _DETAIL_COLUMNS
    ]
    return links.select(
        "site", "relation", "similarity", is_moved.alias("is_moved"), *detail_cols
    )
