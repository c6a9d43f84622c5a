"""Naive reference implementations that compute the operators' expected results."""

import math
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from operator import mul

import numpy as np
import xxhash

from tests.brute_force import group_rows


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def assign_fold(doc: dict, num_folds: int) -> int:
    return zlib.crc32(str(doc["doc_id"]).encode()) % num_folds


def sliding_windows(sequence, window_size: int) -> list:
    return [
        sequence[start : start + window_size]
        for start in range(len(sequence) - window_size + 1)
    ]


def fingerprint(text: str | None) -> int:
    words = encode_utf8(text).lower().split()
    shingles = sliding_windows(words, min(4, len(words))) if words else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def connected_components(fingerprints: dict[int, int], distance: int) -> dict[int, int]:
    component_ids = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_ids else [root_id]
        for doc_id in queue:
            unvisited = fingerprints.keys() - component_ids.keys()
            neighbors = [
                other_id
                for other_id in unvisited
                if (fingerprints[other_id] ^ fingerprints[doc_id]).bit_count()
                <= distance
            ]
            component_ids.update(dict.fromkeys(neighbors, root_id))
            queue += neighbors
    return component_ids


def simhash_groups(docs: list[dict]) -> list[dict]:
    fingerprints = {doc["doc_id"]: fingerprint(doc["text"]) for doc in docs}
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
        }
        for doc_id, component_id in connected_components(fingerprints, 4).items()
    ]


def tokenize_terms(text: str | None) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", encode_utf8(text).lower()))


def benchmark_overlap(docs: list[dict], benchmark: list[dict]) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item in benchmark:
        if words := tokenize_terms(item["text"]):
            for ngram in sliding_windows(words, min(10, len(words))):
                item_ids_by_ngram[ngram].add(item["item_id"])
    rows = []
    for doc in docs:
        words = tokenize_terms(doc["text"])
        matched_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        counts = {
            "n_words": len(words),
            "n_hit": len(matched_positions),
            "n_items": len(item_ids),
        }
        rows.append(
            {
                "doc_id": doc["doc_id"],
                **counts,
                "items_sha256": digest,
                "contaminated": bool(matched_positions),
            }
        )
    return rows


def repeated_bytes(docs: list[dict], window_size: int = 100) -> list[dict]:
    seen, rows = set(), []
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        text = encode_utf8(doc["text"])
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, window_size)):
            if window in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        counts = {
            "n_bytes": len(text),
            "n_removed": len(text) - len(deduplicated),
            "n_spans": len(re.findall(b"x+", duplicate_mask)),
        }
        rows.append(
            {
                "doc_id": doc["doc_id"],
                **counts,
                "kept_sha256": sha256(deduplicated).hexdigest(),
            }
        )
    return rows


def repeated_passages(docs: list[dict], window_size: int = 35) -> list[dict]:
    words_by_doc = {
        doc["doc_id"]: tuple(encode_utf8(doc["text"]).split()) for doc in docs
    }
    window_counts = Counter(
        window
        for words in words_by_doc.values()
        for window in sliding_windows(words, window_size)
    )
    rows = []
    for doc_id, words in words_by_doc.items():
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(words, window_size))
            if window_counts[window] > 1
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        digest = sha256(
            b" ".join(
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            )
        ).hexdigest()
        rows.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed_positions),
                "kept_sha256": digest,
            }
        )
    return rows


def nearest_vectors(embeddings: list[dict]) -> list[dict]:
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]]
        for row in embeddings
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    rows = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        scores = {
            other_id: sum(map(mul, vectors[query_id], vectors[other_id]))
            for other_id in vectors.keys() - {query_id}
        }
        top_k = enumerate(
            sorted(scores, key=lambda other_id: (-scores[other_id], other_id))[:10], 1
        )
        rows += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": neighbor_id,
                "score": scores[neighbor_id],
            }
            for rank, neighbor_id in top_k
        ]
    return rows


def tokens(text: str | None) -> list:
    return [*encode_utf8(text).lower().split(), "end"]


def exact_log_probability(training_texts: list[str], text: str, order: int) -> float:
    """Return the log10 probability under the interpolated n-gram model, using exact counts instead of the filter's."""
    padded_sequences = [("start", *tokens(doc)) for doc in training_texts]
    counts = Counter(
        ngram
        for seq in padded_sequences
        for length in range(1, order + 1)
        for ngram in sliding_windows(seq, length)
    )
    vocabulary = Counter(token for doc in training_texts for token in tokens(doc))
    sequence = ("start", *tokens(text))
    log_probability = 0.0
    for end in range(1, len(sequence)):
        probability = (vocabulary[sequence[end]] + 0.1) / (
            vocabulary.total() + 0.1 * (len(vocabulary) + 1)
        )
        for length in range(1, order):
            ngram = sequence[max(0, end - length) : end + 1]
            backoff_weight = 8 * max(counts[ngram[:-1]], 1) ** 0.7
            probability = (counts[ngram] + backoff_weight * probability) / (
                counts[ngram[:-1]] + backoff_weight
            )
        log_probability += math.log10(probability)
    return log_probability


def build_ngram_profile(texts: list[str | None], size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        normalized = "".join(
            char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
            for char in text or ""
        )
        for word, count in Counter(normalized.split()).items():
            for ngram in [
                *word,
                *sliding_windows(f" {word} ", 2),
                *sliding_windows(f" {word} ", 3),
            ]:
                counts[ngram] += count
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def document_languages(docs: list[dict]) -> list[dict]:
    training_docs = [
        doc for doc in docs if assign_fold(doc, 3) != 1 and doc["lang"] is not None
    ]
    ranks_by_lang = {
        lang: {
            ngram: rank
            for rank, ngram in enumerate(
                build_ngram_profile([doc["text"] for doc in lang_docs], 1000)
            )
        }
        for lang, lang_docs in group_rows(training_docs, "lang").items()
    }
    penalty = max([300, *map(len, ranks_by_lang.values())])
    rows = []
    for doc in docs:
        lang, score = "und", 0.0
        if any(map(str.isalpha, doc["text"] or "")):
            doc_profile = build_ngram_profile([doc["text"]], 300)
            distance, lang = min(
                (
                    sum(
                        (
                            abs(lang_ranks[ngram] - rank)
                            if ngram in lang_ranks
                            else penalty
                        )
                        for rank, ngram in enumerate(doc_profile)
                    ),
                    candidate_lang,
                )
                for candidate_lang, lang_ranks in ranks_by_lang.items()
            )
            score = 1 - distance / (penalty * len(doc_profile))
        rows.append(
            {
                "doc_id": doc["doc_id"],
                "held_out": assign_fold(doc, 3) == 1,
                "lang_pred": lang,
                "score": score,
            }
        )
    return rows
