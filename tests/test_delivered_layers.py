"""Compare incremental file loads through gold with a full rebuild from the exports plus the appended file records."""

import pytest

from revlake import DataError
from revlake.cli import main
from revlake.domain import DEFAULT_AS_OF_CHANGES, SOURCES
from revlake.landing.load import REJECTED_FILES_TABLE, delivery_table_name
from revlake.landing.merge import IncrementalLayers
from revlake.layers.tables import GOLD_TABLES, open_layers
from revlake.run import Run
from revlake.sources.extracts import read_exports, read_landing_files
from revlake.sources.warehouse import Warehouse
from tests.odd_extracts import make_edge_case_tables
from tests.support import (
    Outage,
    assert_tables_equal,
    collect_sorted_rows,
    write_extracts,
)
from tests.test_landing import read_with_python

RUN = Run.daily(DEFAULT_AS_OF_CHANGES)


class SilverFailureWarehouse(Warehouse):
    def commit(self, name, version):
        if name == "silver_feedbacks":
            raise Outage(name)
        super().commit(name, version)


def test_incremental_loads_match_full_rebuild(spark, odd_dir, warehouse, tmp_path):
    files_df = read_landing_files(spark, odd_dir)
    layers = IncrementalLayers(warehouse, RUN)
    layers.seed(read_exports(spark, odd_dir))
    subset_df = files_df.filter("file_id % 3 = 0")
    with pytest.raises(Outage):
        IncrementalLayers(SilverFailureWarehouse(spark, warehouse.root), RUN).load(
            subset_df.union(subset_df)
        )
    with pytest.raises(DataError, match="no longer offered"):
        layers.load(files_df.filter("file_id % 3 = 1"))
    assert main(["absorb", odd_dir, warehouse.root]) == 0

    tables = make_edge_case_tables()
    sorted_files = sorted(
        tables["landing_files"],
        key=lambda file: (file["delivered_on"], file["file_id"]),
    )
    for source in SOURCES:
        contents = (
            file["content"]
            for file in sorted_files
            if file["source_name"] == source.name
        )
        records = [
            record
            for content in contents
            for record in read_with_python(content, source) or []
        ]
        assert warehouse.read(delivery_table_name(source)).count() == len(records)
        tables[source.raw_table] += [
            record | {"row_order": order} for order, record in enumerate(records, 10**6)
        ]
    rebuilt = open_layers(spark, write_extracts(tmp_path / "all", **tables), RUN.as_of)
    for name in [*(source.silver_table for source in SOURCES), *GOLD_TABLES]:
        assert_tables_equal(
            warehouse.read(name).select(rebuilt[name].columns), rebuilt[name]
        )

    delivered_ids = {
        row.get("customer_id")
        for row in tables["raw_customers"]
        if row["row_order"] >= 10**6
    } - {None}
    assert dict(collect_sorted_rows(layers.summary(), "table_name", "delivered_rows"))[
        "silver_customers"
    ] == len(delivered_ids)
    rejected_ids = collect_sorted_rows(warehouse.read(REJECTED_FILES_TABLE), "file_id")
    assert len(rejected_ids) == len(set(rejected_ids)) > 20
