"""Reading the retail tables.

Tables live either in a catalog (``catalog_scan``) or as Parquet folders named after the table below
one root folder (``read_table``). Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan, so callers select and filter freely after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the chain, by the names used throughout the library.
TABLE_NAMES = (
    "outlet_stores",
    "store_profiles",
    "item_hierarchy",
    "item_models",
    "core_costs",
    "market_prices",
    "market_feed",
    "feed_deliveries",
    "store_lists",
    "inventory_history",
    "unit_inventory",
    "manager_specials",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog, with the catalog's schema."""
    return spark.table(name)


class Tables:
    """Lazy access to the retail tables of one folder: ``Tables(spark, d).unit_inventory``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
