"""Generators for small edge-case input tables. All data, including the corrupt records, is synthetic.

Values are sampled from short lists, so that ties, duplicates, mixed nulls and empty strings, and boundary
timestamps are common.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabletrend.sources.tables import TABLE_SCHEMAS
from tests.sheets import build_workbook
from tests.support import utc_timestamp

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
WIDE_SNAPSHOT_MINUTES = (
    "0908_1100",
    "0908_1700",
    "0909_1100",
    "0909_1700",
    "0910_0700",
    "0910_1200",
)
WIDE_BOARD_SCHEMA = (
    "site string, row_no int, track string, college string, major string, quota string, "
    + ", ".join(f"at_2025{minute} string" for minute in WIDE_SNAPSHOT_MINUTES)
)

SITES = [
    (
        "college",
        "u",
        "college",
        None,
        None,
        None,
        "Asia/Seoul",
        60,
        utc_timestamp("2025-09-11 09:00"),
    ),
    (
        "_hidden/site:1",
        "u",
        "college",
        "Law",
        None,
        ["Law"],
        "Nowhere/City",
        0,
        utc_timestamp("2025-09-12 00:00"),
    ),
    (
        "실기 대학",
        "u",
        "practical",
        None,
        None,
        None,
        None,
        None,
        utc_timestamp("2025-09-10 12:00"),
    ),
    (
        "track",
        "u",
        "track",
        None,
        None,
        None,
        "America/New_York",
        120,
        utc_timestamp("2025-09-12 09:00"),
    ),
    ("series", "u", "series", None, None, None, "Asia/Kathmandu", -5, None),
    (
        "section",
        "u",
        "section",
        "R&D 현황",
        " Fixed ",
        None,
        "UTC",
        1,
        utc_timestamp("2025-09-11 00:00"),
    ),
    (
        "section-default",
        "u",
        "section",
        "",
        None,
        None,
        "+09:00",
        360,
        utc_timestamp("2025-09-12 06:00"),
    ),
    ("section-unset", "u", "section", None, None, None, "JST", 60, None),
    (
        "keyword",
        "u",
        "keyword",
        None,
        None,
        [None, "", "Law", "의예과", "a"],
        "EST",
        60,
        utc_timestamp("2025-09-11 09:00"),
    ),
    ("keyword-unset", "u", "keyword", None, None, None, "", 60, None),
    ("unknown-layout", "u", "College", None, None, [], "asia/seoul", 60, None),
    ("no-layout", "u", None, None, None, None, "UTC", 2**31 - 1, None),
]
SITE_NAMES = [site[0] for site in SITES] + ["not-in-sites"]

GROUPS = [None, "", "A", "A", "A", "A_B", " A", "😀", "Ａ"]
MAJORS = [
    "Law",
    "Law",
    "Law",
    "law",
    "B_Law",
    "의예과",
    "Computing",
    "Computinq",
    "",
    "합계",
    "1,234",
    "a<b&c\r\n_x0041_\x01",
]
QUOTAS = ["10", "10", "10", "3", "0", "", "1,000", "약간명", " 10"]
COUNTS = [
    "0",
    "3",
    "7",
    "10",
    "25",
    "25",
    "40",
    "1,234",
    "999999999",
    "1234567890",
    "",
    "-",
    "5\n",
    "٣",
    None,
]
RATIOS = [
    "0",
    "0.30",
    "0.71",
    "0.99:1",
    "1",
    "1.00 : 1",
    "2.5",
    "2.5",
    "5  :1",
    "20.000001",
    "1.",
    "3:2",
    "",
    "",
    None,
]
CELL_TEXTS = [
    *MAJORS[2:11],
    "합계",
    "10",
    "7",
    "1,234",
    "2.5",
    None,
    " x\xa0",
    "\u3000Law\x85",
    "\x1f\u200b",
    "치의예과",
]
CELL_MARKUP = [
    "Law",
    "의예과",
    "A",
    "10",
    "7",
    "2.5 : 1",
    "",
    "&nbsp;A ",
    "<b>x</b>\n y",
    "a <br> b",
    "R&amp;D",
    "<i hidden>z</i>",
]
PRINTED_TIMES = [
    "2025-09-08 09:00",
    "2025.09.08 09:00",
    "2025-09-12 23:59",
    "2025-02-30 09:00",
    "2025-09-08 24:00",
    "",
]
TIME_STEPS = [
    timedelta(microseconds=1),
    timedelta(seconds=20),
    *(timedelta(minutes=m) for m in (1, 1, 2, 3, 90, 150, 360)),
]


def build_arrow_table(schema: str, rows: list[tuple] | list[dict]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    fields = {
        name: ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows],
        pa.schema(fields),
    )


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema or WIDE_BOARD_SCHEMA, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_timestamps(rng: random.Random, num_bursts: int) -> list:
    timestamps = set()
    for hour in rng.sample(range(0, 112, 3), num_bursts):
        timestamp = utc_timestamp("00:00") + timedelta(hours=hour)
        for _ in range(rng.choice([1, 1, 2, 7])):
            timestamps.add(timestamp)
            timestamp += rng.choice(TIME_STEPS)
    return sorted(timestamps)


def _shuffle_with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _generate_history(rng: random.Random):
    def random_unit():
        return (
            rng.choice(GROUPS[:3]),
            rng.choice(GROUPS),
            rng.choice(MAJORS),
            rng.choice(QUOTAS),
            rng.choice([1, 1, 2]),
        )

    for site_idx, site in enumerate(SITE_NAMES):
        units = [random_unit() for _ in range(rng.choice([1, 8, 24]))]
        page_rows = []
        for captured_at in _generate_timestamps(rng, 1 if site_idx == 7 else 30):
            if not page_rows or rng.random() < 0.8:
                sampled_units = rng.choices(units, k=len(units))
                page_rows = [
                    (*unit, rng.choice(COUNTS), rng.choice(RATIOS))
                    for unit in sampled_units
                ]
            for row_idx, (
                track,
                college,
                major,
                quota,
                occurrence,
                applicants,
                ratio,
            ) in enumerate(page_rows):
                track = None if site_idx % 3 == 0 else track
                college = None if site_idx % 4 == 2 else college
                row_metadata = (
                    site,
                    captured_at,
                    f"{captured_at:%Y-%m-%d %H:%M}",
                    row_idx * 2,
                )
                ingested_at = captured_at + timedelta(hours=rng.choice([0, 0, 40]))
                yield *row_metadata, track, None, college, major, quota, applicants, ratio, occurrence, ingested_at


def _generate_page_rows(rng: random.Random):
    for site in SITE_NAMES:
        for captured_at in _generate_timestamps(rng, 6):
            for row_idx in range(rng.choice([1, 2, 24])):
                cells = rng.choices(
                    CELL_TEXTS, k=rng.choice([0, 1, 2, 2, 3, 4, 4, 5, 5, 6, 7, 9])
                )
                headers = rng.choice(
                    [None, [], [], [], [" 합계"], ["b", None, "a ", ""]]
                )
                section = rng.choice(["thead", "tfoot", *["tbody"] * 9])
                table_idx = row_idx // 10 + (rng.random() < 0.1)
                yield site, captured_at, table_idx, row_idx, section, rng.choice(
                    [None, *[cells] * 12]
                ), headers


def _generate_page(rng: random.Random) -> str | None:
    def random_cell():
        tag = rng.choice(["th", "TD", *["td"] * 14])
        attributes = rng.choice(
            [
                " hidden",
                " rowspan=2",
                " rowspan=\"3\" colspan='2'",
                " colspan=0",
                " colspan=x",
                *[""] * 9,
            ]
        )
        nested_table = (
            "<table><tr><td>inner</td></tr></table>" if rng.random() < 0.02 else ""
        )
        return (
            f"<{tag}{attributes}>{rng.choice(CELL_MARKUP)}{nested_table}"
            + rng.choice([f"</{tag}>", f"</{tag}>\n", ""])
        )

    def random_rows():
        widths = rng.choices([0, 1, 2, 3, 4, 4, 5, 5, 5, 6, 7], k=rng.randrange(5))
        return "".join(
            "<tr>"
            + "".join(random_cell() for _ in range(width))
            + rng.choice(["</tr>", ""])
            for width in widths
        )

    def random_section():
        row_groups = rng.choices(
            [
                "{}",
                "<thead>{}</thead>",
                "<tbody>{}",
                "<tbody>{}</tbody>",
                "<tfoot>{}</tfoot>",
            ],
            k=2,
        )
        table = (
            "<table>"
            + "".join(row_group.format(random_rows()) for row_group in row_groups)
            + "</table>"
        )
        heading = rng.choice(
            [
                "<h2><b>R&amp;D</b> 현황</h2>",
                "<H2>Law</H2>",
                "<!-- <tr><td>x -->",
                "<p>note</p>",
            ]
        )
        wrapper = rng.choice(
            ["{}", "{}", "{}", "<div>{}</div>", '<div style="display: none">{}</div>']
        )
        return heading + wrapper.format(table)

    page = "<html><script>'<table><tr>'</script><body>" + "".join(
        random_section() for _ in range(3)
    )
    page += f"<p>{PRINTED_TIMES[len(page) % len(PRINTED_TIMES)]} 기준</p>"
    truncated_page = (
        page[: page.index(">", len(page) // 2) + 1]
        if ">" in page[len(page) // 2 :]
        else page
    )
    return rng.choice(
        [
            None,
            "",
            "<html><h2>closed</h2></html>",
            truncated_page,
            page + "</HTML>",
            *[page + "</body></html>"] * 8,
        ]
    )


def _generate_page_files(rng: random.Random):
    filenames = [
        "20250908T010203Z.html",
        "20240229T235959Z.html",
        "20250229T000000Z.html",
        "20250908T240000Z.html",
    ]
    filenames += [
        "20250908T010260Z.html",
        "20250908T010203Z.html.tmp",
        "20250908T010203Z.html\n",
        "00000101T000000Z.html",
    ]
    contents = [
        None,
        b"",
        b"\xef\xbb\xbf",
        "\ufeff\ufeff표".encode(),
        "표 똠".encode(),
        "표 똠".encode("cp949"),
        b"\xed\xa0\x80",
        b"a\xff",
    ]
    charsets = [None, "UTF-8", "Euc-Kr", "cp949", "latin-1", ""]
    paths = [
        f"pages/{site}/{filename}"
        for site in ("a", "", "a/b", "가 나")
        for filename in filenames
    ]
    yield from (
        (path, utc_timestamp("12:00"), rng.choice(charsets), rng.choice(contents))
        for path in paths
    )
    for charset_idx, charset in enumerate(charsets):
        for content_idx, content in enumerate(contents):
            yield f"pages/{charset_idx}-{content_idx}/{filenames[0]}", utc_timestamp(
                "12:00"
            ), charset, content


def _generate_workbook(rng: random.Random, year: int) -> bytes:
    labels = rng.choice(
        [
            ["단과대명", "학과명"],
            ["전형명", " 모집단위 ", "학과명"],
            ["학과명", "전형명", "단과대명", "모집인원"],
        ]
    )
    snapshots = [
        f"{year}-09-{rng.choice(['08', '09'])} {rng.randrange(0, 24, 3):02}:00"
        for _ in range(rng.choice([0, 1, 4, 5]))
    ]
    values_by_label = {
        "학과명": MAJORS[:-1],
        " 모집단위 ": MAJORS[:-1],
        "모집인원": [10, "3", None],
    }
    is_stacked = rng.random() < 0.5
    rows = [[*labels, "메모", *snapshots]]
    for _ in range(30):
        filled_idx = rng.randrange(5)
        values = [
            (
                rng.choice([*RATIOS, 1.5, " "])
                if not is_stacked or i == filled_idx
                else None
            )
            for i in range(len(snapshots))
        ]
        rows.append(
            [
                *(rng.choice(values_by_label.get(label, GROUPS)) for label in labels),
                "memo",
                *values,
            ]
        )
    return build_workbook(rows, shared=rng.random() < 0.5)


def _generate_workbook_rows(rng: random.Random):
    invalid_workbooks = {
        1: None,
        4: b"",
        7: _generate_workbook(rng, 2025)[:400],
        11: build_workbook([["name", "2025-09-08 09:00"], ["Law", "1"]]),
    }
    site_seasons = [
        (site, season)
        for site in SITE_NAMES
        for season in (2025, 2026)
        if season == 2025 or len(site) % 3
    ]
    for workbook_id, (site, season) in enumerate(site_seasons):
        yield workbook_id, site, season, utc_timestamp("12:00"), invalid_workbooks.get(
            workbook_id, _generate_workbook(rng, rng.choice([season - 1, 2025]))
        )


def _generate_wide_board(rng: random.Random):
    for site in SITE_NAMES[1:]:
        for row_no in range(40):
            key = (
                rng.choice(GROUPS[:3]),
                rng.choice(GROUPS),
                rng.choice([*MAJORS, None]),
                rng.choice([*QUOTAS, None]),
            )
            yield site, row_no, *key, *rng.choices(
                [*RATIOS, None, None], k=len(WIDE_SNAPSHOT_MINUTES)
            )


def _generate_layout_rules(rng: random.Random):
    for layout in ("college", "track", "College", "unused"):
        for width in (1, 2, 4, 5):
            for field in rng.sample(
                ["track", "college", "major", "quota", "ratio", "subject"], width
            ):
                yield layout, width, field, rng.choice(
                    [None, None, 0, 1, -1, -2, 8, -8]
                ), rng.random() < 0.6
    yield "series", 4, "memo", 0, True


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    delays = [timedelta(0), timedelta(hours=1), timedelta(hours=1, microseconds=1)]
    captures = [
        (site, captured_at, captured_at + rng.choice(delays), _generate_page(rng))
        for site in SITE_NAMES
        for captured_at in _generate_timestamps(rng, 6)
    ]
    return write_tables(
        output_dir,
        sites=SITES,
        layout_rules=list(_generate_layout_rules(rng)),
        captures=_shuffle_with_duplicates(rng, captures),
        page_files=list(_generate_page_files(rng)),
        page_rows=_shuffle_with_duplicates(rng, list(_generate_page_rows(rng))),
        ratio_history=_shuffle_with_duplicates(rng, list(_generate_history(rng))),
        wide_board=list(_generate_wide_board(rng)),
        workbooks=list(_generate_workbook_rows(rng)),
    )
