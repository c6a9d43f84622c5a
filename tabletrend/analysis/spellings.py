"""Cluster spelling variants of major names across all sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    md5,
    min_by,
    sequence,
    struct,
    substr,
    when,
)

from tabletrend.functions.measures import is_total
from tabletrend.functions.names import alphanumeric_name
from tabletrend.operators.components import connected_components
from tabletrend.operators.joins import join_summary
from tabletrend.session import materialize

# In shorter names, a one-character difference likely means a different major rather than a typo.
MIN_TYPO_LENGTH = 7


def _hash_text(text: Column | str) -> Column:
    return md5(text)


def _build_single_edit_edges(forms: DataFrame) -> DataFrame:
    """Build edges that connect all normalized forms at edit distance 1 (insertion, deletion or substitution).

    Each form is exploded into its single-character deletion variants. Two forms differ by a substitution if
    they share a variant at the same position; all such forms link to one representative, so the edge count
    is bounded by the character count. They differ by a deletion if one is a variant of the other. Forms and
    variants are shuffled as 128-bit digests, which keeps the shuffle size linear in the name length.
    """
    position = col("place")
    variant = concat(substr("form", lit(1), position - 1), substr("form", position + 1))
    variants = materialize(
        forms.select(
            "node", "form", explode(sequence(lit(1), length("form"))).alias("place")
        ).select(col("node").alias("left"), "place", _hash_text(variant).alias("rest"))
    )
    variant_groups = variants.groupBy("rest", "place").agg(
        F.min("left").alias("right"), count("*").alias("forms")
    )
    substitution_edges = join_summary(
        variants, variant_groups.filter(col("forms") > 1), ["rest", "place"]
    ).select("left", "right")
    deletion_edges = variants.join(
        forms.select(col("node").alias("rest")), "rest", "semi"
    ).select("left", "rest")
    return substitution_edges.union(deletion_edges)


def group_major_spellings(
    history: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return each spelling with its group's size and canonical name, the spelling used by the most sites.

    Spellings are grouped if their alphanumeric forms are equal or are transitively connected by
    single-character edits.
    """
    site_counts = (
        history.groupBy("major")
        .agg(count_distinct("site").alias("sites"))
        .filter(~is_total())
    )
    spellings = materialize(
        site_counts.withColumn("form", alphanumeric_name("major")).withColumn(
            "node", _hash_text("form")
        )
    )
    forms = (
        spellings.filter(length("form") >= max(min_typo_length, 1))
        .select("node", "form")
        .distinct()
    )
    components = connected_components(_build_single_edit_edges(forms))
    # A spelling with no letters or digits gets its own group.
    group_id = when(col("form") == "", _hash_text("major")).otherwise(
        coalesce("component", "node")
    )
    members = spellings.join(components, "node", "left").select(
        "major", "sites", group_id.alias("group")
    )
    groups = members.groupBy("group").agg(
        min_by("major", struct(-col("sites"), "major")).alias("group_name"),
        count("*").alias("group_size"),
    )
    return join_summary(members, groups, ["group"]).drop("group")
