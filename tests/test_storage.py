"""Test working folders, the warehouse and upserts."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from cartflow import runtime
from cartflow.operators.arrivals import Arrivals
from cartflow.sources import files
from cartflow.sources.tables import Table
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming.runner import replay
from tests.support import make_df, values

STOCK = Table("stock", "The shop's stock", {"layer": "test"}, "item string, units int")
LIVE_STOCK = replace(STOCK, key=("item",), snapshot_every=2)


def make_stock_df(spark, **units_by_item):
    rows = [
        {"item": item, "units": count, "is_deleted": count is None}
        for item, count in units_by_item.items()
    ]
    return make_df(spark, rows, f"{STOCK.schema}, is_deleted boolean")


def make_session_stub(master, shared_folder, checkpoints=None):
    spark_context = Mock(master=master, getCheckpointDir=Mock(return_value=checkpoints))
    return Mock(
        sparkContext=spark_context, conf={runtime.SHARED_FOLDER_SETTING: shared_folder}
    )


def test_cluster_uses_configured_shared_folder():
    spark = make_session_stub("yarn", "hdfs:///work/", checkpoints="file:/elsewhere")
    assert runtime.new_shared_path(spark, "x").startswith("hdfs:///work/cartflow-x-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///work/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_shared_folder(make_session_stub(master, None))


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with runtime.default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key) == "0"


def test_temporary_folder_is_deleted_on_exit(spark):
    with files.temporary_folder(spark, "test") as folder:
        assert files.exists(spark, folder)
    assert not files.exists(spark, folder)
    assert files.exists(spark, str(Path(folder).parent))


def test_warehouse_rejects_folder_or_schema_it_does_not_own(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        Warehouse(spark, str(tmp_path))
    with pytest.raises(ValueError, match="already belongs to"):
        Warehouse(spark, str(tmp_path / "second"), schema=warehouse.schema)


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace(STOCK, make_stock_df(spark, a=1))
    failing_df = spark.range(1).selectExpr(
        "'b' AS item", "int(raise_error('source went away')) AS units"
    )
    with pytest.raises(PySparkException, match="source went away"):
        warehouse.replace(STOCK, failing_df)
    assert values(warehouse.read(STOCK)) == [("a", 1)]


def test_streaming_table_rejects_batch_writes(spark, warehouse):
    replay(
        spark,
        Arrivals.of(make_stock_df(spark, a=1)),
        lambda stream: warehouse.append_stream(STOCK, stream),
    )
    with pytest.raises(ValueError, match="fed by a stream"):
        warehouse.replace(STOCK, make_stock_df(spark, b=2))
    assert values(warehouse.read(STOCK)) == [("a", 1)]


def test_batch_table_rejects_streaming_reads_and_writes(spark, warehouse):
    warehouse.replace(STOCK, make_stock_df(spark, a=1))
    with pytest.raises(ValueError, match="written in batch"):
        warehouse.read_stream(STOCK)
    with pytest.raises(ValueError, match="written in batch"):
        replay(
            spark,
            Arrivals.of(make_stock_df(spark, b=2)),
            lambda stream: warehouse.append_stream(STOCK, stream),
        )
    assert values(warehouse.read(STOCK)) == [("a", 1)]
