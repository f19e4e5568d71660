from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import assert_true, col

from revlake.sources.keyed_table import KeyedTable
from revlake.sources.warehouse import MissingTableError, Warehouse
from tests.support import collect_sorted_rows


def test_replace_overwrites_rows_and_schema_and_can_read_previous_version(
    spark, warehouse
):
    warehouse.replace("numbers", spark.range(3))
    previous_df = warehouse.read("numbers")
    version = warehouse.replace(
        "numbers",
        previous_df.filter("id > 0").select((col("id") * 2).alias("twice")),
        by="me",
    )
    assert (
        warehouse.read("numbers").columns,
        collect_sorted_rows(warehouse.read("numbers")),
    ) == (["twice"], [(2,), (4,)])
    assert (version.rows, warehouse.notes("numbers")) == (2, {"by": "me"})
    assert previous_df.count() == 3


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    failing_df = spark.range(0, 8, 1, 8).filter(
        assert_true(col("id") < 7, "disk full").isNull()
    )
    warehouse.replace("kept", spark.range(2))
    for name in ("kept", "new"):
        with pytest.raises(Exception, match="disk full"):
            warehouse.replace(name, failing_df)
    assert warehouse.tables() == ["kept"]
    assert collect_sorted_rows(warehouse.read("kept")) == [(0,), (1,)]
    with pytest.raises(MissingTableError):
        warehouse.read("new")


def test_two_writers_cannot_commit_the_same_version(spark, warehouse):
    version = warehouse.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        warehouse.commit("numbers", version)


def test_append_resolves_columns_by_name_and_merges_schema(spark, warehouse):
    warehouse.append("events", spark.sql("SELECT 1 AS a, 'x' AS b"))
    warehouse.append("events", spark.sql("SELECT true AS c, 2 AS a"))
    assert collect_sorted_rows(warehouse.read("events")) == [
        (1, "x", None),
        (2, None, True),
    ]


def test_empty_tables_and_pre_gregorian_dates_round_trip(spark, warehouse):
    warehouse.replace("nothing", spark.range(5).filter("false"))
    warehouse.replace("ancient", spark.sql("SELECT DATE '0202-01-05' AS day"))
    assert (warehouse.read("nothing").columns, warehouse.version("nothing").rows) == (
        ["id"],
        0,
    )
    assert collect_sorted_rows(warehouse.read("ancient")) == [(date(202, 1, 5),)]


def test_root_path_is_not_treated_as_glob(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/sales [eu] 100%/")
    warehouse.replace("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == 2


def test_resolves_latest_version_after_many_commits(spark, warehouse):
    first_version = warehouse.replace("numbers", spark.range(1))
    for version_number in range(2, 20):
        warehouse.commit("numbers", replace(first_version, number=version_number))
        assert (
            Warehouse(spark, warehouse.root).version("numbers").number == version_number
        )
    assert warehouse.version("numbers").number == 19


def test_sql_reads_current_version(spark, warehouse):
    for row_count in (2, 5):
        warehouse.replace("numbers", spark.range(row_count))
        assert warehouse.sql("SELECT count(*) FROM numbers").first()[0] == row_count


def test_replaced_versions_are_listed_but_not_deleted(spark, warehouse):
    first_version = warehouse.replace("numbers", spark.range(1))
    warehouse.replace("numbers", spark.range(1))
    (Path(warehouse.root) / "numbers" / "00000003-underway").mkdir()
    (unused_folder,) = warehouse.unused_folders("numbers")
    assert (
        Path(unused_folder).name == first_version.parts[0].folder
        and Path(unused_folder).exists()
    )


@pytest.mark.parametrize("name", ["../outside", "a/b", "", "_runs"])
def test_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.replace(name, spark.range(1))


def test_keyed_table_matches_reference_dict_across_merges_and_compactions(
    spark, warehouse
):
    rng, schema = Random(4), "key int, sequence int"
    table = KeyedTable(warehouse, "keyed", ["key"], "sequence", max_parts=3)
    expected = dict.fromkeys(range(24), 0)
    table.seed(spark.createDataFrame(expected.items(), schema))
    base_parts = set()
    for _ in range(6):
        batch = [
            (rng.choice([None, *range(30)]), rng.randrange(1, 5)) for _ in range(5)
        ]
        previous = dict(expected)
        for key, sequence in batch:
            expected[key] = max(sequence, expected.get(key, 0))
        table.merge(spark.createDataFrame(batch, schema))

        added, replaced = (
            expected.items() - previous.items(),
            previous.items() - expected.items(),
        )
        assert set(collect_sorted_rows(table.last_changes())) == {
            (*row, 1) for row in added
        } | {(*row, -1) for row in replaced}
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            spark.createDataFrame(expected.items(), schema)
        )
        parts = warehouse.version("keyed").parts
        assert len(parts) <= 3 and parts[-1].rows <= len(batch)
        base_parts.add(parts[0])
    assert len(base_parts) == 2


def test_large_merges_are_compacted_into_one_part(spark, warehouse):
    table = KeyedTable(
        warehouse, "keyed", ["key"], "sequence", deletes=col("sequence") == 9
    )
    for batch in ([(1, 1), (2, 1)], [(1, 2), (2, 9), (3, 1)]):
        table.merge(
            spark.createDataFrame(batch, "key int, sequence int"), batch_id=len(batch)
        )
    for row_limit, expected_part_count in ((3, 2), (2, 1)):
        table.settle(row_limit)
        assert (len(table.version().parts), table.version().notes["batch_id"]) == (
            expected_part_count,
            3,
        )
        assert collect_sorted_rows(table.read()) == [(1, 2), (3, 1)]
