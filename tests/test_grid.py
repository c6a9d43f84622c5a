"""Test header-based record extraction and merged-cell handling against a simple reference browser model."""

from collections import Counter, defaultdict

from tabletrend.operators.grid import FIELD_HEADERS
from tabletrend.operators.observations import decode_captures
from tabletrend.plans import learning, pages
from tabletrend.schemas import FIELDS, MEASURES
from tabletrend.sources.tables import read_tables
from tests import brute_force
from tests.awkward import write_tables
from tests.browser import Document
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    to_dicts,
    read_input_rows,
    to_tuples,
)

FIELD_BY_HEADER = {
    name: field for field, names in FIELD_HEADERS.items() for name in names
}


def remove_whitespace(text: str | None) -> str | None:
    return text and "".join(text.split())


def extract_records(page: Document) -> dict[int, dict]:
    """Return the records of tables with recognized column headers, keyed by row index."""
    rows, records = defaultdict(dict), {}
    for (row, column), (cell, is_copy) in page.grid().items():
        rows[row][column] = cell, is_copy
    fields_by_table = defaultdict(dict)
    for row in sorted(rows, key=page.rows.index):
        fields, slots = fields_by_table[row.parent.parent], rows[row]
        cell_texts = {
            column: remove_whitespace(cell.visible_text())
            for column, (cell, _) in slots.items()
        }
        if FIELD_BY_HEADER.keys() & cell_texts.values():
            for column in (
                column
                for column, text in cell_texts.items()
                if text in FIELD_BY_HEADER or text == "전년도"
            ):
                fields.setdefault(column, FIELD_BY_HEADER.get(cell_texts[column]))
            continue
        start_columns = {
            column
            for column in slots
            if slots[column][0] is not slots.get(column - 1, [None])[0]
        }
        slot_by_field = {
            field: slots[column]
            for column, field in sorted(fields.items())
            if field
            and column in (start_columns if field in (*MEASURES, "subject") else slots)
        }
        labels = [
            field for field in slot_by_field if field not in (*MEASURES, "subject")
        ]
        if "major" not in fields.values() and labels:
            slot_by_field["major"] = slot_by_field.pop(labels[-1])
        if (
            row.parent.tag != "tbody"
            or "major" not in slot_by_field
            or slot_by_field.get("applicants", (None, True))[1]
        ):
            continue
        record = {
            field: (
                slot_by_field[field][0].visible_text()
                if field in slot_by_field
                else None
            )
            for field in FIELDS
        }
        if (
            remove_whitespace(record["major"]) not in ("소계", "합계", "총계")
            and record["major"] + record["applicants"]
        ):
            subject = (
                f" (실기: {slot_by_field['subject'][0].visible_text()})"
                if "subject" in slot_by_field
                else ""
            )
            records[page.rows.index(row)] = record | {
                "major": record["major"] + subject
            }
    return records


def test_decode_by_headers_for_all_layouts_and_trial_sites(spark, sample_dir):
    def normalize_row(row: dict) -> dict:
        return row | {field: remove_whitespace(row[field]) for field in FIELDS}

    trial_pages = {
        brute_force.capture_key(row): row["html"]
        for row in read_input_rows(sample_dir, "trial_captures")
    }
    documents = {
        brute_force.capture_key(capture): page
        for capture, _, page in brute_force.pages(sample_dir)
    }
    expected = [
        normalize_row(
            {"site": site, "captured_at": captured_at, "row_idx": row_idx, **record}
        )
        for (site, captured_at), page in (
            documents | {key: Document(html) for key, html in trial_pages.items()}
        ).items()
        for row_idx, record in extract_records(page).items()
    ]
    assert_same_rows(
        list(map(normalize_row, to_dicts(pages.decode_by_headers(spark, sample_dir)))),
        expected,
    )


def test_layout_accuracy_for_all_layouts(spark, sample_dir):
    ground_truth = {
        brute_force.capture_key(capture): extract_records(page)
        for capture, _, page in brute_force.pages(sample_dir)
    }
    record_counts = Counter()
    mismatch_counts = Counter()
    for row in to_dicts(
        decode_captures(*read_tables(spark, sample_dir, "captures", "sites"))
    ):
        for field, text in (
            ground_truth[brute_force.capture_key(row)].get(row["row_idx"], {}).items()
        ):
            if None not in (text, row[field]):
                record_counts[row["site"], row["layout"], field] += 1
                mismatch_counts[row["site"], row["layout"], field] += text != row[field]
    assert {layout for _, layout, _ in record_counts} == set(brute_force.LAYOUTS)
    assert not any(
        count
        for (_, layout, field), count in mismatch_counts.items()
        if (layout, field) == ("section", "major")
    )
    expected = {
        (*key, count, mismatch_counts[key]) for key, count in record_counts.items()
    }
    assert set(to_tuples(learning.layout_accuracy(spark, sample_dir))) == expected


def write_page_tables(tmp_path, html: str, layout: str | None = None) -> str:
    captures = [("a", utc_timestamp("10:00"), utc_timestamp("10:00"), html)]
    return write_tables(
        tmp_path, captures=captures, sites=[{"site": "a", "layout": layout}]
    )


def test_handles_merged_labels_header_cells_subtotals_and_prior_year_column(
    spark, tmp_path
):
    header = "<tr><td rowspan=2>대학<td rowspan=2>학과<td colspan=2>접수 현황<td>전년도<tr><td>지원인원<td>모집인원<td>경쟁률"
    html = f"""<table>{header}
        <tr><td colspan=2>Liberal Studies<td>9<td>3<td>1.10
        <tr><td rowspan=3>Arts<th>Dance<td>8<td>4<td>1.20
        <tr><th>기계<td>7<td>5<td>1.30
        <tr><td>소 계<td>15<td>9<td>1.40
        {header}
        <tr><td><td><td><td><td>
        <tr><td colspan=2>Arts 합계<td>24<td>12<td>1.50
        <tr><td colspan=5>전년도 경쟁률은 참고용"""
    data_dir = write_page_tables(tmp_path, html)
    assert to_tuples(
        pages.decode_by_headers(spark, data_dir),
        "college",
        "major",
        *MEASURES,
        order="row_idx",
    ) == [
        ("Liberal Studies", "Liberal Studies", "3", "9", None),
        ("Arts", "Dance", "4", "8", None),
        ("Arts", "기계", "5", "7", None),
    ]
    rules_df = learning.infer_layout_rules(spark, data_dir).filter("cell_count = 3")
    assert dict(to_tuples(rules_df, "field_name", "cell_idx")) == {
        "college": None,
        "applicants": 0,
        "quota": 1,
    }


def test_valid_practical_layout_page_has_no_mismatches(spark, tmp_path):
    html = """<table><tr><th>전형<th>모집단위<th>실기과목<th>모집인원<th>지원인원<th>경쟁률
        <tr><td>Talent<td>Painting<td>Free Drawing<td>4<td>8<td>2.00
        <tr><td>Essay<td colspan=2>Law<td>5<td>5<td>1.00"""
    data_dir = write_page_tables(tmp_path, html, "practical")
    assert set(
        to_tuples(learning.layout_accuracy(spark, data_dir), "records", "misread")
    ) == {(2, 0)}
    majors = to_tuples(
        pages.decode_by_headers(spark, data_dir), "major", order="row_idx"
    )
    assert majors == [("Painting (실기: Free Drawing)",), ("Law",)]
