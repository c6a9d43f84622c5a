"""Predict a site's layout from the features of its pages.

The model is a naive Bayes classifier. It consists of counts, so training is a single aggregation, and a
site is held out by subtracting its own contribution. Every prediction is therefore leave-one-out, at no
extra cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    exp,
    explode,
    format_string,
    lit,
    log,
    size,
    transform,
    try_divide,
    when,
)

from tabletrend.operators.joins import join_summary
from tabletrend.operators.layouts import (
    COLLEGE_LAYOUT,
    KEYWORD_LAYOUT,
    PRACTICAL_LAYOUT,
    SECTION_LAYOUT,
    SERIES_LAYOUT,
    TRACK_LAYOUT,
)
from tabletrend.session import materialize

# The first class is the default prediction. Keyword sites share the college layout's page structure.
LAYOUT_CLASSES = tuple(
    layout.name
    for layout in (
        COLLEGE_LAYOUT,
        PRACTICAL_LAYOUT,
        TRACK_LAYOUT,
        SERIES_LAYOUT,
        SECTION_LAYOUT,
    )
)
_SMOOTHING = 0.1


def extract_page_features(rows: DataFrame) -> DataFrame:
    """Return the distinct features of each site's table rows: header names, full header rows and row widths."""
    header_features = array_append(
        transform("headers", lambda name: concat(lit("name:"), name)),
        concat_ws("|", lit("line:"), "headers"),
    )
    row_features = array(format_string("width:%d+%d", size("headers"), size("cells")))
    features = when(size("cells") == 0, header_features).otherwise(row_features)
    return rows.select("site", explode(features).alias("trait")).distinct()


def detect_layout(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each site in ``rows`` with its ``known_layout``, leave-one-out ``predicted_layout`` and ``confidence``."""
    layout = when(col("layout") == KEYWORD_LAYOUT.name, COLLEGE_LAYOUT.name).otherwise(
        col("layout")
    )
    labeled_sites = sites.select("site", layout.alias("known_layout")).filter(
        col("known_layout").isin(*LAYOUT_CLASSES)
    )
    features = materialize(
        extract_page_features(rows).join(labeled_sites, "site", "left")
    )

    class_count_exprs = [
        count_if(col("known_layout") == name).alias(name) for name in LAYOUT_CLASSES
    ]
    class_sizes = (
        features.select("site", "known_layout")
        .distinct()
        .agg(*class_count_exprs)
        .first()
    )

    def leave_one_out(count: Column, class_name: str) -> Column:
        return count - col("known_layout").eqNullSafe(class_name).cast("int")

    def score_class(class_name: str) -> Column:
        class_size = leave_one_out(lit(class_sizes[class_name]), class_name)
        likelihood = (leave_one_out(col(class_name), class_name) + _SMOOTHING) / (
            class_size + 2 * _SMOOTHING
        )
        # Ignore features that no other labeled site has, since they would only favour the smallest class.
        is_informative = (
            sum(leave_one_out(col(name), name) for name in LAYOUT_CLASSES) > 0
        )
        log_likelihood = F.sum(when(is_informative, log(likelihood)).otherwise(0.0))
        return when(class_size > 0, log(class_size) + log_likelihood)

    scored = (
        join_summary(
            features, features.groupBy("trait").agg(*class_count_exprs), ["trait"]
        )
        .groupBy("site", "known_layout")
        .agg(array(*map(score_class, LAYOUT_CLASSES)).alias("scores"))
    )
    max_score = array_max("scores")
    best_position = coalesce(array_position("scores", max_score).cast("int"), lit(1))
    normalizer = aggregate(
        array_compact("scores"),
        lit(0.0),
        lambda acc, score: acc + exp(score - max_score),
    )
    return scored.select(
        "site",
        "known_layout",
        element_at(lit(list(LAYOUT_CLASSES)), best_position).alias("predicted_layout"),
        coalesce(try_divide(lit(1.0), normalizer), lit(1 / len(LAYOUT_CLASSES))).alias(
            "confidence"
        ),
    )


def compute_detection_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the fraction of labeled sites predicted correctly for each layout."""
    is_correct = (col("predicted_layout") == col("known_layout")).cast("double")
    labeled_sites = predictions.filter(col("known_layout").isNotNull())
    return labeled_sites.groupBy("known_layout").agg(
        F.count("*").alias("sites"), avg(is_correct).alias("accuracy")
    )
