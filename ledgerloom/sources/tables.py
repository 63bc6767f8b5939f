"""Input tables with declared schemas.

Every table is read with an explicit schema so no job pays for schema
inference and a drifted file fails loudly instead of silently changing types.
Column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("business_unit", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("posting_date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 4)),
        T.StructField("memo", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BUDGET_LINES = T.StructType(
    [
        T.StructField("budget_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("business_unit", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("budget", T.DecimalType(18, 4)),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

SHEET_CELLS = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("cell_type", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("formula", T.StringType()),
    ]
)

WORKBOOK_FILES = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
    ]
)

ENTITIES = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ACCOUNT_ROLES = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("line_order", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "ledger_entries": LEDGER_ENTRIES,
    "budget_lines": BUDGET_LINES,
    "sheet_cells": SHEET_CELLS,
    "workbook_files": WORKBOOK_FILES,
    "entities": ENTITIES,
    "account_roles": ACCOUNT_ROLES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read a folder that receives files of table ``name`` as a stream, one file per trigger."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )
