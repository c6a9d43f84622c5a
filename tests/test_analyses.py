"""Test analyses with no SQL equivalent against brute-force results or expected error bounds."""

import math
import random
import re
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from operator import itemgetter

from tabletrend.analysis import matching, spellings
from tabletrend.plans import analytics, quality
from tabletrend.plans.common_sql import BOARD_CTE, CAPTURE_DATE
from tabletrend.schemas import LABELS, UNIT
from tests import brute_force
from tests.brute_force import (
    fill_null_labels,
    group_rows,
    add_occurrence_numbers,
    select_columns,
)
from tests.support import assert_same_rows, to_dicts, run_sql, to_tuples


def select(query: str, data_dir: str) -> list[dict]:
    return run_sql(f"WITH {BOARD_CTE} {query}", data_dir).to_pylist()


def test_major_across_sites(spark, data_dir):
    rows = select(
        "FROM board WHERE NOT is_total AND seats + applicant_count + ratio_value IS NOT NULL",
        data_dir,
    )
    normalized = [
        row
        | {"name": "".join(unicodedata.normalize("NFKC", row["major"]).lower().split())}
        for row in rows
    ]
    expected = []
    for name, units in group_rows(
        [row for row in normalized if row["name"]], "name"
    ).items():
        units.sort(key=itemgetter("site"))
        easiest, hardest = (
            agg_fn(units, key=itemgetter("ratio_value")) for agg_fn in (min, max)
        )
        expected.append(
            {
                "major_name": name,
                "sites": len({row["site"] for row in units}),
                "units": len(units),
                **{
                    measure: sum(row[measure] for row in units)
                    for measure in ("seats", "applicant_count")
                },
                "lowest_ratio": easiest["ratio_value"],
                "easiest_site": easiest["site"],
                "highest_ratio": hardest["ratio_value"],
                "hardest_site": hardest["site"],
            }
        )
    assert_same_rows(analytics.major_across_sites(spark, data_dir), expected)


def test_similar_sites(spark, sample_dir):
    rows = select(
        "SELECT site, list(DISTINCT major) AS majors FROM board WHERE NOT is_total GROUP BY 1 ORDER BY 1",
        sample_dir,
    )
    major_sets = [
        (row["site"], set(row["majors"])) for row in rows if len(row["majors"]) >= 10
    ]
    expected = [
        {
            "site_a": site_a,
            "site_b": site_b,
            "shared_majors": len(a & b),
            "similarity": len(a & b) / len(a | b),
        }
        for (site_a, a), (site_b, b) in combinations(major_sets, 2)
        if 5 * len(a & b) >= 3 * len(a | b)
    ]
    assert_same_rows(analytics.similar_sites(spark, sample_dir), expected)


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(
        long[:n] + long[n + 1 :] == short for n in range(len(long))
    )


def group_similar_names(site_counts: dict[str, int]) -> list[dict]:
    def normalize_name(major):
        lowercased = unicodedata.normalize("NFKC", major).lower()
        return "".join(
            char for char in lowercased if re.match("L.|Nd", unicodedata.category(char))
        )

    normalized = {major: normalize_name(major) for major in site_counts}
    group_by_major = {major: {major} for major in site_counts}
    for (major_a, a), (major_b, b) in combinations(normalized.items(), 2):
        if (a and a == b) or (min(len(a), len(b)) >= 7 and is_one_edit_apart(a, b)):
            merged = group_by_major[major_a] | group_by_major[major_b]
            group_by_major.update(dict.fromkeys(merged, merged))
    return [
        {
            "major": major,
            "sites": site_counts[major],
            "group_name": max(sorted(group), key=site_counts.get),
            "group_size": len(group),
        }
        for major, group in group_by_major.items()
    ]


def test_major_name_groups(spark, data_dir):
    rows = select(
        "SELECT major, count(DISTINCT site) AS sites FROM measured WHERE NOT is_total GROUP BY 1",
        data_dir,
    )
    assert_same_rows(
        quality.major_name_groups(spark, data_dir),
        group_similar_names({row["major"]: row["sites"] for row in rows}),
    )


def test_spellings_are_grouped_transitively_by_single_edits_only(spark):
    chain = ["x" * n + "y" * (40 - n) for n in range(41)]
    near_misses = [
        "abcdefg",
        "abcdef",
        "bacdefg",
        "abcdefgh",
        "zabcdef",
        "abcdeg",
        "𠀀bcdefg",
    ]
    normalization_cases = [
        "ＡＩ 학과",
        "ai학과",
        unicodedata.normalize("NFD", "AI학과"),
        "※",
        "-",
        "",
        "hh",
    ]
    majors = (
        chain + near_misses + normalization_cases + ["가" * 3000, "가" * 2999 + "나"]
    )
    history_df = spark.createDataFrame(
        [("a", major) for major in majors] + [("b", "ai학과")],
        "site string, major string",
    )
    assert_same_rows(
        spellings.group_major_spellings(history_df),
        group_similar_names(dict.fromkeys(majors, 1) | {"ai학과": 2}),
    )


def test_approx_ratio_quantiles(spark, data_dir):
    query = f"""SELECT {CAPTURE_DATE} AS day, list(ratio_value ORDER BY ratio_value) AS ratios
        FROM measured WHERE NOT is_total AND ratio_value IS NOT NULL GROUP BY 1"""
    ratios_by_day = {row["day"]: row["ratios"] for row in select(query, data_dir)}
    result = to_dicts(analytics.approx_ratio_quantiles(spark, data_dir))
    assert {row["capture_date"]: row["readings"] for row in result} == {
        day: len(ratios) for day, ratios in ratios_by_day.items()
    }
    for row in result:
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = math.floor((quantile - 0.001) * row["readings"])
            max_rank = math.ceil((quantile + 0.001) * row["readings"])
            assert (
                row[name]
                in ratios_by_day[row["capture_date"]][max(min_rank - 1, 0) : max_rank]
            )


def test_approx_distinct_units(spark, data_dir):
    rows_by_day = group_rows(
        select(f"SELECT *, {CAPTURE_DATE} AS day FROM ratio_history", data_dir), "day"
    )
    result = to_dicts(
        analytics.approx_distinct_units(spark, data_dir).orderBy("capture_date")
    )
    assert [row["capture_date"] for row in result] == sorted(rows_by_day)
    cumulative_units = set()
    for row in result:
        rows = rows_by_day[row["capture_date"]]
        units = set(map(itemgetter(*UNIT), rows))
        cumulative_units |= units
        assert row["stored_rows"] == len(rows)
        for name, exact in {
            "units": units,
            "majors": {row["major"] for row in rows},
            "units_so_far": cumulative_units,
        }.items():
            assert abs(row[name] - len(exact)) <= max(2, 0.05 * len(exact))


def parse_ratio(text: str | None) -> float | None:
    match = re.fullmatch(r"([0-9]{1,9}(\.[0-9]{1,6})?)( *: *1)?", text or "")
    return match and float(match[1])


def load_season_ratios(data_dir, past_boards: bool = False) -> list[dict]:
    cells_by_workbook = group_rows(
        [
            cell
            for cell in brute_force.workbook_cells(data_dir)
            if cell["season"] == 2025
        ],
        "workbook_id",
    )
    previous_rows = [
        cell
        for cells in cells_by_workbook.values()
        for cell in max(group_rows(cells, "snapshot").items())[1]
    ]
    if past_boards:
        workbook_sites = {cell["site"] for cell in previous_rows}
        previous_rows += [
            row
            for row in select("SELECT DISTINCT * FROM past_boards", data_dir)
            if row["site"] not in workbook_sites
        ]
    current_rows = select("FROM board", data_dir)
    common_sites = {row["site"] for row in previous_rows} & {
        row["site"] for row in current_rows
    }

    def get_ratios_by_unit(rows, order_col):
        unit_rows = [
            row
            for row in rows
            if row["site"] in common_sites
            and not re.fullmatch("합계|총계|,*([0-9],*){1,9}", row["major"])
        ]
        units = add_occurrence_numbers(
            fill_null_labels(unit_rows), ("site", *LABELS), order_col
        )
        return {
            itemgetter("site", *LABELS, "occurrence")(row): parse_ratio(row["ratio"])
            for row in units
        }

    return [
        get_ratios_by_unit(previous_rows, "row_no"),
        get_ratios_by_unit(current_rows, "row_order"),
    ]


def test_season_comparison(spark, data_dir):
    previous, current = load_season_ratios(data_dir)
    expected = [
        {
            **dict(zip(("site", *LABELS, "occurrence"), key)),
            "status": (
                "dropped"
                if key not in current
                else "both" if key in previous else "added"
            ),
            "last_ratio": previous.get(key),
            "this_ratio": current.get(key),
            "growth": (
                current[key] / previous[key]
                if previous.get(key) and current.get(key) is not None
                else None
            ),
        }
        for key in previous.keys() | current.keys()
    ]
    assert_same_rows(analytics.season_comparison(spark, data_dir), expected)


def test_season_pace(spark, data_dir):
    cells = [
        cell for cell in brute_force.workbook_cells(data_dir) if cell["season"] == 2025
    ]
    readings = add_occurrence_numbers(
        fill_null_labels(select("FROM measured", data_dir)),
        ("site", "captured_at", *LABELS),
        "row_order",
    )
    readings_by_site = group_rows(readings, "site")
    unit_key = ("site", *LABELS, "occurrence")
    expected = []
    for (site, snapshot), previous_cells in group_rows(
        fill_null_labels(cells), "site", "snapshot"
    ).items():
        cutoff = (
            f"{datetime.fromisoformat(snapshot) + timedelta(weeks=52):%Y-%m-%d %H:%M}"
        )
        as_of_rows = [
            row for row in readings_by_site[site] if row["snapshot"] <= cutoff
        ]
        if not as_of_rows or all(
            row["snapshot"] < cutoff for row in readings_by_site[site]
        ):
            continue
        previous_ratios = {
            itemgetter(*unit_key)(cell): parse_ratio(cell["ratio"])
            for cell in add_occurrence_numbers(previous_cells, LABELS, "row_no")
        }
        for row in max(group_rows(as_of_rows, "captured_at").items())[1]:
            if itemgetter(*unit_key)(row) in previous_ratios and not row["is_total"]:
                previous_ratio = previous_ratios[itemgetter(*unit_key)(row)]
                current_ratio = parse_ratio(row["ratio"])
                pace = (
                    current_ratio / previous_ratio
                    if previous_ratio and current_ratio is not None
                    else None
                )
                snapshots = {
                    "last_snapshot": snapshot,
                    "this_snapshot": row["snapshot"],
                }
                expected.append(
                    select_columns(row, *unit_key)
                    | snapshots
                    | {
                        "last_ratio": previous_ratio,
                        "this_ratio": current_ratio,
                        "pace": pace,
                    }
                )
    assert_same_rows(analytics.season_pace(spark, data_dir), expected)


def test_matching_covers_all_units_and_preserves_exact_matches(spark, data_dir):
    previous, current = load_season_ratios(data_dir, past_boards=True)
    links = to_dicts(analytics.match_units_across_seasons(spark, data_dir))

    def get_unit_keys(side, rows):
        keys = (
            (row["site"], *(row[f"{side}_{name}"] for name in (*LABELS, "occurrence")))
            for row in rows
        )
        return [key for key in keys if key[-1]]

    assert (set(get_unit_keys("last", links)), set(get_unit_keys("this", links))) == (
        previous.keys(),
        current.keys(),
    )
    exact_matches = [row for row in links if row["relation"] == "same"]
    assert get_unit_keys("last", exact_matches) == get_unit_keys("this", exact_matches)
    assert sorted(get_unit_keys("last", exact_matches)) == sorted(
        previous.keys() & current.keys()
    )


def test_matching_classifies_each_change_type(spark):
    previous_majors = [
        "법학과",
        "ai 학과",
        "토양분석전공",
        "무용학과",
        "영상공연공전공",
        "기계설계학과",
        "자동차설계학과",
        "전기전자공학부",
        "철학과",
    ]
    current_majors = [
        "법학과",
        "AI학과",
        "토양분석학과",
        "무용학과",
        "영상공연공학과",
        "기계설계자동차설계학부",
        "전기전자재료공학과",
        "전자공학과",
        "간호학과",
    ]
    rows = [
        (
            "a",
            "",
            "예술" if is_current and major == "무용학과" else "본부",
            major,
            1,
            is_current,
            order,
            1.0,
        )
        for is_current, majors in ((False, previous_majors), (True, current_majors))
        for order, major in enumerate(majors)
    ]
    schema = "site string, track string, college string, major string, occurrence int, is_current boolean, "
    links_df = matching.match_units(
        spark.createDataFrame(rows, schema + "row_order bigint, ratio_value double")
    )
    assert set(to_tuples(links_df, "relation", "last_major", "this_major")) == {
        ("same", "법학과", "법학과"),
        ("respelled", "ai 학과", "AI학과"),
        ("moved", "무용학과", "무용학과"),
        ("renamed", "토양분석전공", "토양분석학과"),
        ("renamed", "영상공연공전공", "영상공연공학과"),
        ("merged", "기계설계학과", "기계설계자동차설계학부"),
        ("merged", "자동차설계학과", "기계설계자동차설계학부"),
        ("split", "전기전자공학부", "전기전자재료공학과"),
        ("split", "전기전자공학부", "전자공학과"),
        ("closed", "철학과", None),
        ("opened", None, "간호학과"),
    }


def generate_unit_changes(units: list[tuple], rng: random.Random):
    """Generate a synthetic previous season for one site, yielding (change type, old units, new units)."""
    while units:
        track, college, major = unit = units.pop()
        stem = major[:-2]
        change_type = rng.choice(
            ["same"] * 8 + "moved renamed both merged split opened closed".split()
        )
        if change_type == "split" and units and units[-1][0] == track:
            other = units.pop()
            yield change_type, [(track, college, f"{other[2][:-2]}·{stem}학부")], [
                unit,
                other,
            ]
            continue
        old_major = rng.choice([f"첨단{major}", f"{stem}시스템전공", f"{stem}계열"])
        old_parent_labels = rng.choice([(track, "옛대학"), ("옛전형", college)])
        old_units_by_type = {
            "moved": [(*old_parent_labels, major)],
            "renamed": [(track, college, old_major)],
            "both": [(*old_parent_labels, old_major)],
            "merged": [
                (track, college, f"{stem}이론전공"),
                (track, college, f"{stem}실무전공"),
            ],
            "opened": [None],
        }
        yield (
            change_type if change_type in old_units_by_type else "same"
        ), old_units_by_type.get(change_type, [unit]), [unit]
        if change_type == "closed":
            yield change_type, [
                (
                    track,
                    college,
                    rng.choice(
                        ["고전문헌학과", "한문번역전공", "축산낙농학부", f"야간{major}"]
                    ),
                )
            ], [None]


def test_matching_precision_and_recall_per_synthetic_change_type(spark, sample_dir):
    query = "SELECT * FROM board WHERE regexp_full_match(major, '[가-힣A-Za-z]{3,}(학과|학부|전공)') ORDER BY site, row_order"
    rng = random.Random(1)
    ground_truth = defaultdict(set)
    rows = set()
    for site, board in group_rows(
        fill_null_labels(select(query, sample_dir)), "site"
    ).items():
        units = list(
            {row["major"][:-2]: itemgetter(*LABELS)(row) for row in board}.values()
        )
        for change_type, old_units, new_units in generate_unit_changes(units, rng):
            ground_truth[change_type] |= {
                (site, old, new) for old in old_units for new in new_units
            }
            rows |= {
                (site, *unit, 1, side is new_units, 0, 1.0)
                for side in (old_units, new_units)
                for unit in side
                if unit
            }
    schema = "site string, track string, college string, major string, occurrence int, is_current boolean, "
    links_df = matching.match_units(
        spark.createDataFrame(
            sorted(rows), schema + "row_order bigint, ratio_value double"
        )
    )

    predicted = defaultdict(set)
    for link in to_dicts(links_df):
        unit_pair = [
            tuple(link[f"{side}_{label}"] for label in LABELS)
            for side in ("last", "this")
        ]
        change_type = (
            "both"
            if link["relation"] == "renamed" and link["is_moved"]
            else link["relation"]
        )
        predicted[change_type].add(
            (link["site"], *(unit if unit[-1] else None for unit in unit_pair))
        )
    true_positives = {
        change_type: len(predicted[change_type] & expected)
        for change_type, expected in ground_truth.items()
    }
    scores = {
        change_type: (
            count / len(predicted[change_type]),
            count / len(ground_truth[change_type]),
        )
        for change_type, count in true_positives.items()
    }
    assert len(scores) == 8 and min(map(min, scores.values())) >= 0.9, scores
