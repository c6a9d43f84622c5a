"""Test that key-based filtering and deduplication avoid shuffling rows without changing the results."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tabletrend.operators import joins
from tabletrend.schemas import CAPTURE_KEY, CAPTURES_SCHEMA, RATIO_HISTORY_SCHEMA
from tabletrend.session import TASK_ROWS_SETTING, setting
from tabletrend.sources.history import History
from tests.awkward import build_arrow_table
from tests.support import assert_same_rows, utc_timestamp, shuffle_writes

PAGES, PAGE_ROWS = 5, 130


@pytest.fixture(params=["roomy", "full"])
def bitmap(request, monkeypatch):
    """Run with the default bitmap size, then with a bitmap small enough to force hash collisions."""
    if request.param == "full":
        monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)


def make_reading(site, captured_at, order, college="", ratio="1.0") -> tuple:
    return (
        site,
        captured_at,
        "10:00",
        order,
        None,
        None,
        college,
        "Law",
        "10",
        "5",
        ratio,
        1,
        utc_timestamp("12:00"),
    )


def make_daily_file_rows(spark) -> list[list[tuple]]:
    """Return history rows grouped into one file per day, with as many files as Spark's default parallelism."""
    days = [
        utc_timestamp("10:00") + timedelta(days=day)
        for day in range(spark.sparkContext.defaultParallelism)
    ]
    return [
        [
            make_reading(str(site), day, order)
            for site in range(PAGES)
            for order in range(PAGE_ROWS)
        ]
        for day in days
    ]


def create_history_table(spark, table_dir, file_rows):
    table_dir.mkdir()
    for file_idx, rows in enumerate(file_rows):
        pq.write_table(
            build_arrow_table(RATIO_HISTORY_SCHEMA, rows),
            table_dir / f"{file_idx}.parquet",
        )
    return spark.read.schema(RATIO_HISTORY_SCHEMA).parquet(str(table_dir))


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_filter_by_keys_matches_join_with_null_and_duplicate_keys(spark, bitmap, how):
    keys = [(None, 1), (1, None), (None, None), *((number, 1) for number in range(100))]
    df = spark.createDataFrame(
        [(*key, text) for key in keys for text in ("a", "a", None)],
        "x int, y int, t string",
    )
    keys_df = spark.createDataFrame([*keys[::2], (-1, -1)], "x int, y int")
    assert_same_rows(
        joins.filter_by_keys(df, keys_df, ["x", "y"], how),
        df.join(keys_df, ["x", "y"], how),
    )


def test_filter_and_append_handle_empty_tables(spark, tmp_path):
    df = create_history_table(
        spark, tmp_path / "in", [[make_reading("a", utc_timestamp("10:00"), 0)]]
    )
    history = History(spark, tmp_path / "out")
    assert_same_rows(joins.filter_by_keys(df, df.limit(0), CAPTURE_KEY, "anti"), df)
    assert joins.filter_by_keys(df.limit(0), df, CAPTURE_KEY, "semi").isEmpty()
    history.append(df.limit(0), "seed", distinct=True)
    assert history.store.exists() and history.read().isEmpty()


def test_finds_unseen_pages_without_shuffling_html(spark, tmp_path):
    history = History(spark, tmp_path / "out")
    page_bytes = 64 * 1000
    history.append(
        create_history_table(spark, tmp_path / "in", make_daily_file_rows(spark)[:1]),
        "seed",
    )
    captures_df = spark.createDataFrame(
        [
            (str(site), utc_timestamp("10:00"), utc_timestamp("10:00"), "")
            for site in range(9)
        ],
        CAPTURES_SCHEMA,
    )
    # Fill the synthetic pages with pseudorandom hex so compression can't hide a shuffle.
    random_hex = expr(
        "array_join(transform(sequence(1, 1000), n -> sha2(concat(site, '/', n), 256)), '')"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1), shuffle_writes(
        spark
    ) as shuffle_metrics:
        unseen = history.unseen(
            captures_df.withColumn("html", random_hex).localCheckpoint(), "next"
        ).collect()
    assert sorted((row.site, len(row.html)) for row in unseen) == [
        (str(site), page_bytes) for site in range(PAGES, 9)
    ]
    assert shuffle_metrics["bytes"] < page_bytes


def test_initial_load_deduplicates_date_clustered_history(spark, tmp_path, bitmap):
    file_rows = make_daily_file_rows(spark)
    captured_at = utc_timestamp("10:00")
    edge_cases = [
        make_reading(None, captured_at, 0),
        make_reading("a", None, 0),
        make_reading("b", captured_at, None),
        make_reading("c", captured_at, -1),
    ]
    file_rows[0] += [
        *edge_cases,
        file_rows[0][0],
        make_reading("d", captured_at, None),
        make_reading("d", captured_at, 0),
    ]
    file_rows[-1] += [
        *edge_cases,
        file_rows[0][2 * PAGE_ROWS - 1],
        make_reading("3", captured_at, 7, None),
        make_reading("4", captured_at, 7, ratio="2.0"),
    ]
    df = create_history_table(spark, tmp_path / "in", file_rows)
    history = History(spark, tmp_path / "out")
    history.append(df, "seed", distinct=True)
    assert_same_rows(history.read().select(df.columns), df.distinct())


@pytest.mark.parametrize("layout", ["by date", "mixed dates", "large tasks"])
def test_unique_readings_are_shuffled_only_when_write_requires_repartitioning(
    spark, tmp_path, layout
):
    file_rows = make_daily_file_rows(spark)
    if layout == "mixed dates":
        file_rows = [
            [
                make_reading(row[0], row[1] + timedelta(days=row[3] % 6), row[3])
                for row in rows
            ]
            for rows in file_rows
        ]
    distinct_count = sum(map(len, file_rows))
    file_rows[-1] += file_rows[0][:PAGE_ROWS]
    df = create_history_table(spark, tmp_path / "in", file_rows)
    history = History(spark, tmp_path / "out")
    with setting(
        spark, TASK_ROWS_SETTING, 10 if layout == "large tasks" else distinct_count
    ), shuffle_writes(spark) as shuffle_metrics:
        history.append(df, "seed", distinct=True)
    assert history.read().count() == distinct_count
    assert (
        shuffle_metrics["rows"] < distinct_count / 2
        if layout == "by date"
        else shuffle_metrics["rows"] > distinct_count
    )
