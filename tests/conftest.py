import pytest

from revlake.domain import SOURCES
from revlake.session import build_session
from revlake.sources.csv_export import write_export
from revlake.sources.extracts import ROW_ORDER, read_raw
from revlake.sources.warehouse import Warehouse
from tests.odd_extracts import write_edge_case_extracts
from tests.support import settings, write_extracts


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small edge-case extracts with nulls, duplicates, ties and boundary dates."""
    return write_edge_case_extracts(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_exports(spark, odd_dir, tmp_path_factory):
    """The edge-case extracts as multi-file CSV exports."""
    export_dir = tmp_path_factory.mktemp("odd_exports")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for source in SOURCES:
            write_export(
                read_raw(spark, odd_dir, source),
                f"{export_dir}/{source.export_name}",
                ROW_ORDER,
            )
    return str(export_dir)


@pytest.fixture(scope="session")
def sound_exports(tmp_path_factory):
    """Three single-file exports for one fictional company that pass all error-level checks."""
    contents = {
        "customers.csv": [
            "customer_id,name,email,plan,segment,status,created_at,country",
            "CUST-1,Firma,ti@firma.example,growth,SMB,active,2023-01-05,br",
        ],
        "subscriptions.csv": [
            "coupon,subscription_id,customer_id,plan,status,mrr,start_date,end_date,billing_cycle",
            ",sub_1,CUST-1,starter,active,99.00,2023-01-05,,monthly",
            "X5,SUB-1,CUST-1,growth,active,349.00,2023-01-05,,monthly",
        ],
        "feedbacks.csv": [
            "feedback_id,customer_id,type,channel,sentiment,message,created_at,nps_score,resolved",
            "FB-1,CUST_1,praise,nps,positive,Ótimo,2023-02-01,9.0,True",
        ],
    }
    export_dir = tmp_path_factory.mktemp("sound_exports")
    for name, lines in contents.items():
        (export_dir / name).write_text("\n".join([*lines, ""]), "utf-8", newline="\r\n")
    return str(export_dir)
