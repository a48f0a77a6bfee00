"""Readers for the input tables, stored in a data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schema

TABLES = {
    "workbooks": schema.WORKBOOKS,
    "sheet_rows": schema.SHEET_ROWS,
    "csv_files": schema.CSV_FILES,
    "long_records": schema.LONG_RECORDS,
    "staged_sales": schema.STAGED_SALES,
    "monthly_sales": schema.MONTHLY_SALES,
    "sales_revisions": schema.SALES_REVISIONS,
    "categories": schema.CATEGORIES,
    "label_lists": schema.LABEL_LISTS,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published monthly sales table."""
    return read_table(spark, data_dir, "monthly_sales")
