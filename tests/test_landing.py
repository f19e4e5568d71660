"""Tests for reading landing files. The files are synthetic, and some are intentionally malformed."""

import csv
import io
from random import Random

import pytest

from revlake.domain import NULL_MARKERS, SOURCES, SUBSCRIPTIONS
from revlake.landing import deliveries
from revlake.landing.load import (
    REJECTED_FILES_TABLE,
    delivery_table_name,
    load_deliveries,
)
from revlake.run import Run
from tests.odd_extracts import make_edge_case_tables
from tests.support import make_dataframe, collect_sorted_rows

HEADER = ",".join(SUBSCRIPTIONS.columns)


def files(spark, *contents):
    return make_dataframe(
        spark,
        "landing_files",
        [{"source_name": "subscriptions", "content": text} for text in contents],
    )


def read_with_python(content, source):
    """Parse CSV content into dicts of non-null fields, or return None if the file should be rejected."""
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    if not set(source.columns) <= set(header) or any(
        len(record) > len(header) for record in records
    ):
        return None
    return [
        {
            name: value
            for name, value in zip(header, record)
            if value not in NULL_MARKERS
        }
        for record in records
    ]


def test_loaded_records_match_csv_module(spark, warehouse):
    landing_files = make_edge_case_tables()["landing_files"]
    load_deliveries(
        warehouse,
        make_dataframe(spark, "landing_files", landing_files),
        Run.start(run_id="load-1"),
    )
    rejected_ids = {
        row.file_id for row in warehouse.read(REJECTED_FILES_TABLE).collect()
    }
    for source in SOURCES:
        expected = {}
        for file_id, file in enumerate(landing_files, 1):
            if file["source_name"] == source.name:
                records = read_with_python(file["content"], source)
                assert records is not None or file_id in rejected_ids
                expected |= {
                    (file_id, i): (file["file_name"], record)
                    for i, record in enumerate(records or [], 1)
                }
        actual = {
            (row.file_id, row.record_no): (
                row._source_file,
                {name: row[name] for name in source.columns if row[name] is not None}
                | row.extra_columns,
            )
            for row in warehouse.read(delivery_table_name(source)).collect()
        }
        assert actual == expected
        assert not rejected_ids & {file_id for file_id, _ in actual}


def test_malformed_input_parsing_matches_csv_module(spark):
    rng = Random(10)
    bodies = [
        "".join(rng.choices(['"', '"', ",", "\n", "\r\n", "\r", "x", " ", "\\"], k=12))
        for _ in range(1500)
    ]
    contents = [f"{HEADER}\n{body}" for body in bodies]
    expected = {
        (file_id, record_no): record
        for file_id, content in enumerate(contents, 1)
        for record_no, record in enumerate(
            read_with_python(content, SUBSCRIPTIONS) or [], 1
        )
    }
    actual = deliveries.read(files(spark, *contents), SUBSCRIPTIONS).collect()
    assert {
        row[:2]: {name: row[name] for name in SUBSCRIPTIONS.columns if row[name]}
        for row in actual
    } == expected


def test_rejected_files_include_reason(spark):
    files_df = files(
        spark,
        None,
        HEADER[16:-14],
        f"{HEADER}\r\n",
        f"{HEADER}\n{HEADER},",
        f"{HEADER}\n\n",
    )
    rejected_df = deliveries.find_rejected_files(
        files_df, [deliveries.read(files_df, SUBSCRIPTIONS)]
    )
    assert collect_sorted_rows(rejected_df, "file_id", "reason", "missing_columns") == [
        (1, "missing", None),
        (2, "missing_columns", "billing_cycle,subscription_id"),
        (3, "empty", None),
        (4, "overlong_record", None),
    ]


def test_validation_error_reports_file_and_missing_columns(spark):
    deliveries.require_ok_status(
        deliveries.inspect_headers(files(spark, f"{HEADER}\nx"))
    )
    with pytest.raises(
        deliveries.DeliveryError,
        match="file 2: missing_columns subscription_id; file 3: missing",
    ):
        deliveries.require_ok_status(
            deliveries.inspect_headers(files(spark, f"{HEADER}\nx", HEADER[16:], None))
        )


def test_line_count_handles_all_line_endings(spark):
    files_df = files(
        spark, f"{HEADER}\r\na\nb", f'{HEADER}\n"a\rb"\n\n', f"{HEADER}\na,,,,,,,,\n"
    )
    assert collect_sorted_rows(deliveries.count_lines_and_records(files_df)) == [
        (1, 2, 2, 0, True),
        (2, 3, 1, 0, False),
        (3, 1, 1, 1, True),
    ]


def test_large_fields_and_unclosed_quotes_do_not_affect_other_files(spark):
    large_field = 'x,"\n' * 300_000
    escaped = large_field.replace('"', '""')
    files_df = files(
        spark,
        f'{HEADER}\n"{escaped}"',
        f'{HEADER},x,x\n"open,{escaped}',
        f'{HEADER}\n5" disk\nb',
    )
    records = deliveries.read(files_df, SUBSCRIPTIONS).collect()
    assert [row.subscription_id for row in records if row.file_id != 2] == [
        large_field,
        '5" disk',
        "b",
    ]


def test_preview_ignores_content_beyond_record_limit(spark):
    files_df = files(spark, f'{HEADER}\n1\n\n2,,,,,,,,,,\nNA\n"unclosed')
    preview_df = deliveries.preview_records(files_df, SUBSCRIPTIONS, size=3)
    assert collect_sorted_rows(preview_df, "record_no", "subscription_id") == [
        (1, "1"),
        (2, "2"),
        (3, None),
    ]
