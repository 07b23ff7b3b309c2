"""Readers for raw files in their original formats.

They return the same shapes as the raw-zone tables in :mod:`orderlake.sources.inputs`,
so every plan works on either. Lineage comes from the hidden ``_metadata`` column of the
file scan (``file_path`` is a full URI); no input is read twice for schema inference
because every reader takes an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import CSV_HEADER, PRODUCT_XML_SCHEMA, RAW_FIELDS


def _string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_fixed_width_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (``value``) with its ``source_file``."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("source_file"))


def read_tsv(spark: SparkSession, path: str, quote: str = "") -> DataFrame:
    """Tab-separated history with a header of the standard field names; all strings.

    Quoting is off so that quotes inside values are kept as text. Name the ``quote`` character of files
    that quote values; a doubled one then stands for itself.
    """
    return (
        spark.read.schema(_string_schema(RAW_FIELDS))
        .option("sep", "\t").option("header", True).option("enforceSchema", False)
        .option("quote", quote).option("escape", quote or "\\")
        .csv(path)
        .select(*RAW_FIELDS, F.col("_metadata.file_path").alias("source_file"))
    )


def read_csv_positional(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated history; its own header is skipped and columns are named by position.

    Quoted values write a quote as two.
    """
    return (
        spark.read.schema(_string_schema(CSV_HEADER))
        .option("header", True).option("enforceSchema", True).option("escape", '"')
        .csv(path)
        .select(*CSV_HEADER, F.col("_metadata.file_path").alias("source_file"))
    )


def read_product_xml(spark: SparkSession, path: str, row_tag: str = "product",
                     schema: T.StructType | None = PRODUCT_XML_SCHEMA) -> DataFrame:
    """One row per ``product`` element; attributes gain a ``_`` prefix.

    With the default explicit schema, model numbers stay text. Pass ``schema=None`` to
    let Spark infer types, which costs an extra pass and reads ``007`` as 7.
    """
    reader = spark.read.option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.xml(path)


def read_order_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Arrived order files as (file_name, arrived_at, body): one row per whole file."""
    return spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("body"),
    )


def infer_json_schema(spark: SparkSession, path: str) -> T.StructType:
    """Infer the nested schema of a directory of order JSON files by reading all of them.

    This is a full extra pass over the input; pipelines use a declared schema instead.
    """
    return spark.read.json(path).schema
