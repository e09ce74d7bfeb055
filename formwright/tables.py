"""Declared schemas of the input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "form_cells": "workbook_id string, sheet_no int, row_no int, col_no int, value string, fill string",
    "form_sheets": "workbook_id string, file_name string, sheet_no int, sheet_name string, visible boolean",
    "form_merges": (
        "workbook_id string, sheet_no int, merge_no bigint, first_row int, last_row int, "
        "first_col int, last_col int"
    ),
    "form_files": "path string, modification_time timestamp, length bigint, content binary",
    "form_registry": (
        "workbook_id string, form_key string, version int, profile string, sheet_override string, "
        "submitted_by string, submitted_at timestamp, received_at timestamp"
    ),
    "layout_profiles": (
        "profile string, main_header_row int, number_of_header_rows int, props_header_start_col int, "
        "props_header_tally_first int, props_header_end_col int, no_summary_table_rows int, "
        "summary_table_sum_row int, sheet_name string, country_col string, store_col string, "
        "storesap_col string, main_cols array<string>, drop_rows_with array<string>, "
        "entity_list array<string>"
    ),
    "batch_lookup": (
        "lookup_row bigint, product_name string, batch string, vendor_code string, lead_time_days string"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class FormTables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
