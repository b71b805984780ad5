"""Readers for the star schema tables in a query's input folder (plain Parquet or a warehouse)."""

from pyspark.sql import DataFrame, SparkSession

from exprlake.plans.load import WAREHOUSE_TABLES, read_warehouse
from exprlake.sinks.table_set import TableSet
from exprlake.sources.tables import Star, read_table


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read all four star schema tables."""
    is_warehouse = TableSet(spark, folder, WAREHOUSE_TABLES).commits()
    return read_warehouse(spark, folder) if is_warehouse else Star.read(spark, folder)


def read_star_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one star schema table by name."""
    warehouse = TableSet(spark, folder, WAREHOUSE_TABLES)
    return (
        warehouse.read(table_name)
        if warehouse.commits()
        else read_table(spark, folder, table_name)
    )


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``fact_expression`` table."""
    return read_star_table(spark, folder, "fact_expression")


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``dim_sample`` table."""
    return read_star_table(spark, folder, "dim_sample")


def read_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``dim_gene`` table."""
    return read_star_table(spark, folder, "dim_gene")


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``dim_run`` table."""
    return read_star_table(spark, folder, "dim_run")
