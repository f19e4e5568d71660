"""Tests for loading CSV exports. The files are synthetic, and some are intentionally malformed."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from revlake.domain import NULL_MARKERS
from revlake.session import with_single_splits
from revlake.sources.csv_export import CsvExport, ExportError, write_export
from tests.support import collect_sorted_rows, settings

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "256",
    "spark.sql.files.openCostInBytes": "0",
}


def load(spark, path, columns=("id", "text")):
    export = CsvExport(spark, str(path), columns)
    records_df = export.records()
    return export, records_df.columns, collect_sorted_rows(records_df)


def write(path, content):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content.encode())
    return path


@pytest.mark.parametrize(
    "line_breaks", [[], ["\n", "\r", "\r\n"]], ids=["single lines", "line breaks"]
)
def test_round_trip_preserves_text_and_row_order(spark, tmp_path, line_breaks):
    rng = Random(5)
    tokens = [*"\"',\\ \t\xa0#é🙂\0\N{BYTE ORDER MARK}", '""', "NA", *line_breaks]

    def make_random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    records = [(make_random_text(), make_random_text()) for _ in range(2000)] + [
        (None, None),
        ("long", 'x,"' * 500_000),
    ]
    rows = [(index * 3, *record) for index, record in enumerate(records)]
    rng.shuffle(rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_export(
            spark.createDataFrame(rows, "place long, id string, text string"),
            f"{tmp_path}/x.csv",
            "place",
        )
    assert len(list(tmp_path.glob("x.csv/part-*"))) > 1

    expected = [
        (i, *(None if v in NULL_MARKERS else v for v in record))
        for i, record in enumerate(records, 1)
    ]
    assert load(spark, tmp_path / "x.csv")[2] == expected


ROW_ORDER_LAYOUTS = {
    "separate ranges": [
        range(start * 100, start * 100 + 10 + start * 7 % 12)[::-1]
        for start in range(12)
    ][::-1],
    "a range of several files": [range(12_000, 12_010), range(12_000), []],
    "interleaved ranges": [range(start, 90, 3) for start in range(3)],
    "a range within another": [[1, 50], [10, 11], [60, 61]],
    "a null in a later range": [[1, 2], [None, 3, 4]],
}


@pytest.mark.parametrize("layout", ROW_ORDER_LAYOUTS)
def test_export_is_sorted_regardless_of_file_layout(spark, tmp_path, layout):
    (tmp_path / "table").mkdir()
    schema = pa.schema({"place": pa.int64(), "id": pa.string(), "text": pa.string()})
    for file_index, sort_keys in enumerate(ROW_ORDER_LAYOUTS[layout]):
        rows = [
            {"place": key, "id": f"at {key}", "text": "two\nlines"} for key in sort_keys
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            tmp_path / "table" / f"{file_index}.parquet",
        )
    df = with_single_splits(spark).read.parquet(f"{tmp_path}/table")
    write_export(df, f"{tmp_path}/x.csv", "place", has_fixed_tasks=True)

    sort_keys = sorted(
        (key for keys in ROW_ORDER_LAYOUTS[layout] for key in keys),
        key=lambda k: (k is not None, k),
    )
    assert load(spark, tmp_path / "x.csv")[2] == [
        (i, f"at {k}", "two\nlines") for i, k in enumerate(sort_keys, 1)
    ]


@pytest.mark.parametrize("text", ["plain", '"two\nlines"'])
def test_preserves_row_order_across_file_splits(spark, tmp_path, text):
    path = write(
        tmp_path / "x.csv",
        "id,text\n" + "".join(f"{i},{text}\n" for i in range(1, 301)),
    )
    with settings(spark, TINY_SPLITS_CONF):
        assert load(spark, path)[2] == [
            (i, str(i), text.strip('"')) for i in range(1, 301)
        ]


def test_quoted_field_can_span_multiple_splits(spark, tmp_path):
    rng = Random(9)
    texts = [
        "".join(rng.choices(["\n", "\r\n", '""', "7,x"], k=rng.choice([0, 3, 400])))
        for _ in range(40)
    ]
    records = ["id,text", *(f'{i},"{text}"' for i, text in enumerate(texts, 1))]
    with settings(spark, TINY_SPLITS_CONF):
        rows = load(spark, write(tmp_path / "x.csv", "\r\n\r\n".join(records)))[2]
    assert rows == [
        (i, str(i), text.replace('""', '"') or None) for i, text in enumerate(texts, 1)
    ]


@pytest.mark.parametrize(
    "content, texts",
    [
        ('id,text\n1,"a\nb"\r\n2,c\r\n3,NA\r\n', ["a\nb", "c", None]),
        ('id,text\r\n1,"a\nb"\n2,c\n3,d\n', ["a\nb", "c", "d"]),
        ('id,text\n1,"a\nb"\n  \n2,c\n', ["a\nb", "c"]),
        ("id,text\n1,a\r\n  \n2,c\n", ["a", "c"]),
        (
            'id,text\r\n1,"a\r"\r\n2,b\r\n3,"c\r"\n4\r\n5,\r\n',
            ["a\r", "b", "c\r", None, None],
        ),
    ],
)
def test_handles_mixed_line_endings_and_skips_blank_lines(
    spark, tmp_path, content, texts
):
    expected = [(i, str(i), text) for i, text in enumerate(texts, 1)]
    assert load(spark, write(tmp_path / "x.csv", content))[2] == expected


def test_record_numbers_are_stable_without_caching_when_parallelism_changes(
    spark, tmp_path
):
    path = write(
        tmp_path / "x.csv", "id,text\n" + "".join(f"{i},x\n" for i in range(1, 301))
    )
    split_by_parallelism_conf = {"spark.sql.files.openCostInBytes": "0"}
    with settings(spark, split_by_parallelism_conf):
        records_df = CsvExport(spark, str(path), ["id"]).records()
    assert (
        "InMemoryTableScan"
        not in records_df._jdf.queryExecution().executedPlan().toString()
    )
    for parallelism in ("3", "50"):
        records_df.sparkSession.conf.set(
            "spark.sql.leafNodeDefaultParallelism", parallelism
        )
        assert collect_sorted_rows(records_df, *records_df.columns) == [
            (i, str(i), "x") for i in range(1, 301)
        ]


def test_null_markers_are_configurable(spark, tmp_path):
    export = CsvExport(
        spark, str(write(tmp_path / "x.csv", 'id,text\nNA,-\n"",\n')), ["id"]
    )
    assert collect_sorted_rows(export.records(["-"])) == [
        (1, "NA", None),
        (2, None, None),
    ]


def test_reads_files_in_natural_sort_order_with_per_file_headers(spark, tmp_path):
    export_dir = tmp_path / "day [1] 100%.csv"
    write(export_dir / "part 10.csv", 'text,sales.rep,id,ID\r\n"c\r\nd",Ana,3,x\r\n')
    write(export_dir / "part 9.csv", '\N{BYTE ORDER MARK}"id","text"\n1,a\n\n2')
    write(export_dir / "part 11.csv", "id,text\n")
    write(export_dir / "part 12.csv", "")
    export, columns, rows = load(spark, export_dir)
    assert columns == ["record_no", "id", "text", "sales.rep", "ID_4"]
    assert rows == [
        (1, "1", "a", None, None),
        (2, "2", None, None, None),
        (3, "3", "c\r\nd", "Ana", "x"),
    ]
    assert (export.name, export.line_count) == ("day [1] 100%.csv", 5)


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    path = write(tmp_path / "x.csv", 'id,text\n1,5" disk\n2,b\n')
    assert load(spark, path)[2] == [(1, "1", '5" disk'), (2, "2", "b")]


@pytest.mark.parametrize(
    "content, complaint",
    [
        (None, "does not exist"),
        ("", "lacks the columns id, text"),
        ("id;text\n1;a\n", "lacks the columns id, text"),
        ("id,TEXT\n1,a\n", "lacks the columns text"),
        ("id,text\r\n\r\n", "has no records"),
    ],
)
def test_rejects_invalid_exports(spark, tmp_path, content, complaint):
    path = tmp_path / "x.csv" if content is None else write(tmp_path / "x.csv", content)
    with pytest.raises(ExportError, match=complaint):
        load(spark, path)


@pytest.mark.parametrize("first", ["a", '"a\nb"', '"a\r"'])
def test_load_fails_on_record_with_too_many_fields(spark, tmp_path, first):
    with pytest.raises(Exception, match="more fields than its header"):
        load(spark, write(tmp_path / "x.csv", f"id,text\n1,{first}\n2,b,surplus\n"))
