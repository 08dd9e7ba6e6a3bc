"""Bootstrap an event store and a warehouse from existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.runtime import new_scratch_path
from clickloom.sources.tables import read_events, read_table
from clickloom.storage.event_store import EventStore
from clickloom.storage.star import LOCATION_FLOW, TOP_PRODUCTS, Dimension, Fact
from clickloom.storage.warehouse import Warehouse

STORED_FACTS = {
    LOCATION_FLOW: "stored_location_flow",
    TOP_PRODUCTS: "stored_top_products",
}


def read_star_tables(
    spark: SparkSession, data_dir: str, *tables: Dimension | Fact
) -> dict[Dimension | Fact, DataFrame]:
    """Read the given dimension and fact tables from `data_dir`."""
    return {
        table: read_table(spark, data_dir, STORED_FACTS.get(table, table.name))
        for table in tables
    }


def create_warehouse_copy(
    spark: SparkSession, data_dir: str, *tables: Dimension | Fact, root: str = ""
) -> Warehouse:
    """Copy `tables` from `data_dir` into a new warehouse at `root` (by default, in the shared scratch folder)."""
    warehouse = Warehouse(spark, root or new_scratch_path(spark, "warehouse"))
    warehouse.import_tables(read_star_tables(spark, data_dir, *tables))
    return warehouse


def create_event_store_copy(
    spark: SparkSession, data_dir: str, root: str = ""
) -> EventStore:
    """Copy the events from `data_dir` into a new event store at `root` (by default, in the shared scratch folder)."""
    store = EventStore(spark, root or new_scratch_path(spark, "store"))
    store.import_history(read_events(spark, data_dir))
    return store
