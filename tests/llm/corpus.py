"""Generators for a small edge-case corpus. All text is synthetic."""

import math
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
_SYLLABLES = {
    "en": "the and ing er on at th wh ble tion".split(),
    "de": "der ung sch ein keit ä ü ß pf tz".split(),
    "ko": "의 학 과 대 는 을 하 다 에 서".split(),
}


def prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def _generate_texts(rng: random.Random, benchmark_items: list[str]) -> list[tuple]:
    regular_texts = [
        (prose(rng, rng.randint(1, 300), lang), lang)
        for lang in rng.choices(list(_SYLLABLES), k=90)
    ]
    passage = prose(rng, 70)
    long_text = prose(rng, 900)
    repeated_phrase = prose(rng, 36)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "1234 !!",
        "x",
        "A b\vC",
        "É É é\x00 😀 \x1f" * 30,
        "a" * 700,
        "ha " * 400,
    ]
    texts += [
        "ab cd ef " * 60,
        f"{repeated_phrase} but {repeated_phrase}",
        prose(rng, 60_000),
        *[prose(rng, 50)] * 25,
    ]
    texts += [
        f"{prose(rng, rng.randint(0, 30))} {passage}\n{prose(rng, rng.randint(0, 30))}"
        for _ in range(20)
    ]
    texts += [
        " ".join(passage.split()[start : start + size])
        for start, size in ((0, 34), (3, 35), (35, 35), (20, 36))
    ]
    texts += [f"<{passage[9 : 9 + size]}>" for size in (99, 100, 101)] + [
        passage.upper(),
        passage.replace(" ", "\t "),
    ]
    for _ in range(25):
        words = long_text.split()
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(" ".join(words))
    for item in benchmark_items:
        words = item.split()
        texts += [f"{prose(rng, 9)} {', '.join(words).upper()}. {prose(rng, 4)}"]
        texts += [" ".join(words[:9]), " ".join(words[9:19])]
    return regular_texts + [
        (text, rng.choice(["en", "en", None]))
        for text in [*texts, " ".join(benchmark_items)]
    ]


def write_edge_case_corpus(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    benchmark_items = [prose(rng, num_words) for num_words in (3, 10, 11, 30, 45)]
    texts = _generate_texts(rng, benchmark_items)
    doc_ids = rng.sample(
        [-(2**63), 2**63 - 1, *range(-50, len(texts) - 52)], len(texts)
    )
    sources = rng.choices(
        ["big", "Zed", "é", "tiny", None, "b"], [30, 6, 5, 1, 4, 5], k=len(texts)
    )

    vectors = [
        [rng.gauss(0, 0.2) * (rng.random() < 0.7) for _ in range(12)]
        for _ in range(900)
    ]
    vectors[100:140] = [vectors[0]] * 40
    vectors[200:205] = [
        None,
        [0.5] * 11 + [None],
        [math.nan] * 12,
        [-math.inf] * 12,
        [],
    ]
    vectors[300], vectors[400] = [0.0] * 12, [-0.3, 0.9]
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": [text for text, _ in texts],
            "lang": [lang for _, lang in texts],
            "source": sources,
            # Extra columns whose names deliberately collide with the operators' own columns.
            **dict.fromkeys(
                "size count shard row verdict offset fingerprint spans score _range".split(),
                sources,
            ),
        },
        "benchmark": {
            "item_id": [2, 10, 1, None, 1, 5, 6, 10],
            "text": [*benchmark_items, None, "?!", benchmark_items[1]],
        },
        "embeddings": {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)
