"""Detect and remove training documents that contain benchmark text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from tabletrend.llm.frames import exclude_doc_ids
from tabletrend.llm.phrase_index import PhraseIndex
from tabletrend.session import tidy


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``n_words``, ``n_hit`` (words covered by any match) and the sorted matching ``item_ids`` per ``doc_id``.

    Matches come from :meth:`PhraseIndex.search`. Null text has zero words. Benchmark rows that share an id are treated
    as one item. Items with a null id count toward ``n_hit`` but are omitted from ``item_ids``.
    """
    matches = index.search(benchmark, window, slop)
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    hits = (
        matches.withColumn("new_words", new_words)
        .groupBy("doc_id")
        .agg(
            F.sum("new_words").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    report = index.documents().join(hits, "doc_id", "left")
    return report.fillna({"n_hit": 0}).withColumn(
        "item_ids", coalesce("item_ids", array())
    )


@tidy
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the documents that match no benchmark window, preserving all columns.

    Rows are deduplicated by id, and rows with a null id are dropped.
    """
    return exclude_doc_ids(
        docs,
        PhraseIndex.build(docs)
        .search(benchmark, window, slop)
        .select("doc_id")
        .distinct(),
    )
