"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters by descending frequency, with ties broken by code
point. N-grams are extracted from lowercased, space-padded words, which consist only of letters and combining marks.
Each text is assigned the language whose profile has the smallest out-of-place distance from the text's profile.
"""

from __future__ import annotations

import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from tabletrend.llm.arrays import lookup_sorted, concat_ranges, runs
from tabletrend.llm.frames import settle, encode_utf8
from tabletrend.llm.tasks import ROW_BYTES, map_text_batches, apply_text_udf
from tabletrend.session import ensure_parallelism

UNDETERMINED = "und"

# Maps each language to its profile n-grams, most frequent first.
LanguageProfiles = dict[str, list[str]]

_MAX_PROFILE_ENTRIES = 5_000_000
# Limit batches to 1,024 texts so that a text index and three letters always fit in 63 bits.
_BATCH_BYTES = 1024 * ROW_BYTES
# An n-gram is packed into one integer: 21 bits per code point, first one in the highest bits, zero-padded.
_NGRAM_BIT_SHIFTS = (42, 21, 0)


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(character) << shift for character, shift in zip(ngram, _NGRAM_BIT_SHIFTS)
    )


def _decode_ngram(ngram: int) -> str:
    return "".join(
        chr(ngram >> shift & 0x1FFFFF) for shift in _NGRAM_BIT_SHIFTS
    ).rstrip("\0")


def _normalize_character(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _count_ngrams(
    texts: list[str], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group of texts, returning (group ids, n-grams, counts) sorted by group and n-gram."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    distinct_points = np.flatnonzero(np.bincount(code_points))
    # In this compact alphabet, index 0 is padding and index 1 is the space.
    alphabet, alphabet_ids = np.unique(
        [0, *(_normalize_character(chr(point)) for point in distinct_points.tolist())],
        return_inverse=True,
    )
    point_to_id = np.zeros(distinct_points[-1] + 1, np.int64)
    point_to_id[distinct_points] = alphabet_ids[1:]
    char_ids = np.append(point_to_id[code_points], [1, 1])
    base = len(alphabet)

    first = char_ids[:-2]
    second = char_ids[1:-1]
    third = char_ids[2:]
    unigram_keys = (
        np.repeat(group_ids * base, [len(text) + 2 for text in texts]) + first
    ) * base**2
    bigram_keys = unigram_keys + second * base
    keys = np.concatenate(
        [
            unigram_keys[first > 1],
            bigram_keys[(first > 1) | (second > 1)],
            (bigram_keys + third)[second > 1],
        ]
    )
    keys.sort()
    run_starts, counts = runs(keys)
    keys = keys[run_starts]
    ngrams = np.zeros(len(run_starts), np.int64)
    for shift in reversed(_NGRAM_BIT_SHIFTS):
        quotient = keys // base
        ngrams |= alphabet[keys - quotient * base] << shift
        keys = quotient
    return keys, ngrams, counts


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _count_ngrams_by_language(rows: pa.RecordBatch) -> tuple:
    texts = _decode_texts(rows["text"].to_pylist())
    languages = rows["lang"].dictionary_encode()
    language_ids, ngrams, counts = _count_ngrams(
        texts, languages.indices.to_numpy().astype(np.int64)
    )
    return languages.dictionary.take(language_ids), ngrams, counts


def train_language_profiles(
    docs: DataFrame, profile_size: int = 1000
) -> LanguageProfiles:
    """Build a profile of the top ``profile_size`` n-grams for each ``lang``, counted over each row's full ``text``.

    Rows with a null language are ignored. Duplicate rows are counted once per occurrence.
    """
    labelled_df = ensure_parallelism(
        docs.filter(col("lang").isNotNull()).select(
            col("lang").cast("string"), encode_utf8().alias("text")
        )
    )
    batch_counts = map_text_batches(
        labelled_df,
        _count_ngrams_by_language,
        "lang string, gram bigint, count bigint",
        _BATCH_BYTES,
    )
    total_counts = batch_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    ranked_df = settle(
        total_counts.select("lang", rank.alias("rank"), "gram").filter(
            col("rank") <= profile_size
        )
    )
    if ranked_df.count() > _MAX_PROFILE_ENTRIES:
        raise ValueError(
            "The profiles are too large to send to every task. Does lang really hold languages?"
        )
    profiles = {}
    for language, _, ngram in sorted(ranked_df.collect()):
        profiles.setdefault(language, []).append(_decode_ngram(ngram))
    return profiles


def _find_nearest_profile(
    texts: list[bytes], ranks_by_language: dict, penalty: int, top: int
) -> tuple:
    texts = _decode_texts(texts)
    text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    max_count = counts.max(initial=0)
    num_ngrams = max(1, len(ngrams))
    sort_order = (
        np.sort(
            (text_ids * (max_count + 1) + max_count - counts) * num_ngrams
            + np.arange(len(ngrams))
        )
        % num_ngrams
    )
    ranks = concat_ranges(0, np.bincount(text_ids))
    sort_order = sort_order[ranks < top]
    ranks = ranks[ranks < top]
    text_ids = text_ids[sort_order]
    ngrams = pa.array(ngrams[sort_order]).dictionary_encode()
    distinct_ngrams = ngrams.dictionary.to_numpy()
    ngram_indices = ngrams.indices.to_numpy()

    max_distance = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1) * penalty
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    best_languages = np.full(len(texts), UNDETERMINED, object)
    best_scores = np.full(len(texts), -1.0)
    for language, (profile_ngrams, profile_ranks) in ranks_by_language.items():
        matched_ranks = lookup_sorted(
            profile_ngrams, profile_ranks, distinct_ngrams, -penalty
        )[ngram_indices]
        score = (
            1
            - np.bincount(
                text_ids, np.minimum(np.abs(ranks - matched_ranks), penalty), len(texts)
            )
            / max_distance
        )
        is_better = has_letter & (score > best_scores)
        best_languages[is_better], best_scores[is_better] = language, score[is_better]
    return best_languages, np.maximum(best_scores, 0)


def detect_language(
    text_col: str, profiles: LanguageProfiles, top: int = 300
) -> Column:
    """Return a struct of the ``lang`` that best matches the full text's ``top`` n-grams and a ``score`` from 0 to 1.

    An n-gram's distance is the difference between its text and profile ranks, or the length of the longest profile if
    it is missing from the profile. The score is ``1 - distance / max_distance``. Ties are broken by language name.
    The result is ``und`` with score 0 if the text is null or has no letters, or if there are no profiles.
    """
    encoded_profiles = {
        language: np.array(
            [_encode_ngram(ngram) for ngram in profiles[language]], np.int64
        )
        for language in sorted(profiles)
    }
    ranks = {
        language: (np.sort(ngrams), np.argsort(ngrams))
        for language, ngrams in encoded_profiles.items()
    }
    penalty = max([top, *map(len, profiles.values())])
    detect_fn = partial(
        _find_nearest_profile, ranks_by_language=ranks, penalty=penalty, top=top
    )
    return apply_text_udf(
        detect_fn, "lang string, score double", encode_utf8(text_col), _BATCH_BYTES
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose ``text`` contains letters and scores at least ``min_score`` for some profiled language.

    If there are no profiles, detection is skipped and every text containing a letter is kept.
    """
    if not profiles:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions_df = ensure_parallelism(docs).select(
        struct("*").alias("row"), detect_language("text", profiles).alias("verdict")
    )
    return predictions_df.filter(
        (col("verdict.lang") != UNDETERMINED) & (col("verdict.score") >= min_score)
    ).select("row.*")
