"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative word count through that document, divided by the source's target. Sorting by finish time interleaves the
queues so that every prefix of the mix has the target proportions. The mix is then truncated at the budget.

Only ids and sizes are shuffled. Prefix sums are distributed, so neither a single source nor the list of sources has
to fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from tabletrend.llm.frames import deduplicate_by_key, settle, with_exclusive_prefix_sum
from tabletrend.operators.joins import null_safe_join
from tabletrend.session import tidy

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``source`` and ``size`` in words (0 for a null text).

    Null is treated as a regular source. Rows are deduplicated by ``doc_id``, and rows with a null id are dropped.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    deduped_df = deduplicate_by_key(docs.select("doc_id", "text", "source"))
    return settle(deduped_df.select("doc_id", "source", word_count.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern`` in code point order, nulls last."""
    sources = sizes.select("source", col("source").isNull().alias("unnamed")).distinct()
    indexed_df = with_exclusive_prefix_sum(
        sources, "number", lit(1), ["unnamed", "source"]
    )
    weights = lit([float(weight) for weight in pattern])
    return indexed_df.select(
        "source", weights[col("number") % len(pattern)].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: int | None = None, max_epochs: int = 3
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``, its weighted share of the word ``budget``.

    The budget defaults to the corpus size. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources by weight. A source without a positive, finite weight gets a target
    of 0. If a source has several valid weights, the largest is used.
    """
    weight = col("weight").cast("double")
    max_weights = (
        weights.filter(weight < math.inf)
        .groupBy("source")
        .agg(F.max(weight).alias("weight"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = null_safe_join(sources, max_weights, ["source"], "left")
    sources = settle(sources.withColumn("weight", greatest("weight", lit(0.0))))
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    # Water-filling: increase the words per unit of weight until no additional source reaches its cap.
    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        agg_exprs = F.sum(when(is_capped, cap).otherwise(0)), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        if (
            not uncapped_weight
            or (next_words_per_weight := (budget - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            break
        words_per_weight = next_words_per_weight
    return sources.select(
        "source",
        "source_size",
        least(cap, col("weight") * words_per_weight).alias("target"),
    )


def _shuffle_key(epoch: Column | str, seed: Column | str) -> Column:
    """Return the pseudorandom sort key that orders a document within its source's queue for one epoch."""
    return xxhash64(col("doc_id").cast("bigint"), epoch, seed)


@tidy
def fair_queue(
    sizes: DataFrame, targets: DataFrame, max_epochs: int = 3, seed: int = 0
) -> DataFrame:
    """Return the mix, one row per sample: ``doc_id``, ``source``, ``size``, ``epoch``, ``finish`` and ``offset``.

    ``offset`` is the number of preceding words and defines the mix order. The mix ends at the last whole document
    that fits within the sum of the targets. Documents with no words are excluded. Ties in finish time are broken by
    ``doc_id``. The result depends only on the input rows and ``seed``, which is included as a column.
    """
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    eligible_df = null_safe_join(
        sizes.filter(col("size") > 0), targets.filter(col("target") > 0), ["source"]
    )
    num_epochs = least(ceil(col("target") / col("source_size")), lit(max_epochs)).cast(
        "int"
    )
    samples_df = eligible_df.withColumn(
        "epoch", explode(sequence(lit(0), num_epochs - 1))
    )
    keyed_df = samples_df.withColumn("draw", _shuffle_key("epoch", lit(seed)))
    cumulative_df = with_exclusive_prefix_sum(
        keyed_df, "sent", col("size"), ["epoch", "draw", "doc_id"], ["source"]
    )
    finish_time = (col("sent") + col("size")) / col("target")
    finish_times_df = cumulative_df.select(
        "doc_id", "source", "size", "epoch", finish_time.alias("finish")
    )
    offsets_df = with_exclusive_prefix_sum(
        finish_times_df, "offset", col("size"), ["finish", "doc_id", "epoch"]
    )
    return offsets_df.filter(col("offset") + col("size") <= budget).withColumn(
        "seed", lit(seed)
    )


def build_document_mix(docs: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, each repeated once per occurrence in the :func:`fair_queue` result.

    The mix takes a prefix of each source's queue, so the last sample determines which documents are included. Only
    that one row per source is joined to the texts, which avoids a shuffle when the sources are few enough to broadcast.
    """
    last_sample = max_by(
        struct("epoch", "seed", _shuffle_key("epoch", "seed").alias("draw"), "doc_id"),
        "offset",
    )
    cutoffs_df = settle(queue.groupBy("source").agg(last_sample.alias("end")))
    eligible_df = (
        deduplicate_by_key(docs)
        .filter(col("text").rlike(_WORD_PATTERN))
        .select("source", "doc_id", struct("*").alias("row"))
    )
    sort_key = struct(_shuffle_key("end.epoch", "end.seed").alias("draw"), "doc_id")
    repeat_count = col("end.epoch") + (
        sort_key <= struct("end.draw", "end.doc_id")
    ).cast("int")
    return null_safe_join(eligible_df, cutoffs_df, ["source"]).select(
        inline(array_repeat("row", repeat_count))
    )
