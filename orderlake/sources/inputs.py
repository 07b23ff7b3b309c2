"""Readers for the lake's raw zone as it is delivered: one Parquet table per input.

Each raw input has already been read from its original file format once, so the
tables keep the text exactly as it appeared, plus the file it came from:

* ``batch_fixed_lines``  -- 2017 history, one fixed-width text line per row (``value``)
* ``batch_tsv_rows``     -- 2018 history, tab-separated fields by header name
* ``batch_csv_rows``     -- 2019 history, comma-separated fields under the file's own header
* ``order_stream_files`` -- 2020 orders, one arrived JSON file per row
* ``order_update_files`` -- later changes of orders, in the same layout
* ``product_catalog``    -- the catalog as read from its XML export

Readers never name a column list, so Spark prunes columns and pushes filters into the
Parquet scan for whatever the downstream plan needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources import files

INPUT_TABLES = (
    "batch_fixed_lines",
    "batch_tsv_rows",
    "batch_csv_rows",
    "order_stream_files",
    "order_update_files",
    "product_catalog",
)


def input_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw-zone table by name."""
    if name not in INPUT_TABLES:
        raise ValueError(f"unknown input table {name!r}; expected one of {INPUT_TABLES}")
    return spark.read.parquet(input_path(base_dir, name))


@dataclass(frozen=True)
class RawInputs:
    """The five raw inputs of one lake, as lazily read DataFrames."""

    fixed_lines: DataFrame
    tsv_rows: DataFrame
    csv_rows: DataFrame
    order_files: DataFrame
    catalog: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "RawInputs":
        return cls(
            fixed_lines=read_input(spark, base_dir, "batch_fixed_lines"),
            tsv_rows=read_input(spark, base_dir, "batch_tsv_rows"),
            csv_rows=read_input(spark, base_dir, "batch_csv_rows"),
            order_files=read_input(spark, base_dir, "order_stream_files"),
            catalog=read_input(spark, base_dir, "product_catalog"),
        )

    @classmethod
    def from_files(cls, spark: SparkSession, folder: str, orders: str, tsv_quote: str = "") -> "RawInputs":
        """The inputs as original files: ``fixed``, ``tsv``, ``csv`` and ``catalog`` (XML) in ``folder``, JSON in ``orders``."""
        return cls(
            fixed_lines=files.read_fixed_width_text(spark, f"{folder}/fixed"),
            tsv_rows=files.read_tsv(spark, f"{folder}/tsv", tsv_quote),
            csv_rows=files.read_csv_positional(spark, f"{folder}/csv"),
            order_files=files.read_order_json_files(spark, orders),
            catalog=files.read_product_xml(spark, f"{folder}/catalog"),
        )
