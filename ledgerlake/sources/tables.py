"""Landed tables: the provider extracts, the bronze object listing and the dimensions.

Each table is one Parquet dataset named after it inside a data folder.  Reading
goes through ``spark.read.parquet`` so that column pruning and filters reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "fetch_log",
    "provider_statements",
    "provider_prices",
    "provider_profiles",
    "bronze_objects",
    "sector_lookup",
    "watchlist",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def brought_together(df: DataFrame, *columns: str) -> DataFrame:
    """Rows of a table with rows of equal ``columns`` in one partition.

    There are some partitions for each one that is read, so what a task holds doesn't grow with the table.
    """
    return df.repartition(4 * max(1, df.rdd.getNumPartitions()), *columns)


class Tables:
    """Lazy access to the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def sector_table(spark: SparkSession, mapping: dict[str, str]) -> DataFrame:
    """A sector dimension ``(ticker, sector)`` from a ticker-to-sector mapping held by the caller."""
    return spark.createDataFrame(sorted(mapping.items()), "ticker string, sector string")
