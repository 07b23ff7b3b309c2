"""Raw batch ingestion: three yearly formats into one dataset of 19 strings plus lineage.

Each format keeps its own missing-value convention until it lands:

* fixed width: fields are cut by position, lose spaces at both ends, and blanks become null;
* tab- and comma-separated: the exact token ``null`` becomes null and nothing is trimmed.

Every row is stamped with the file it came from and the load time. The three results
line up by column name and are the input of every table build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.cleaning import blank_to_null, token_to_null, trim_spaces
from orderlake.schemas import CSV_HEADER, FIXED_WIDTH_LAYOUT, RAW_FIELDS


def _lineage(source_file: str = "source_file") -> list:
    return [F.col(source_file).alias("ingest_file_name"),
            F.current_timestamp().alias("ingested_at")]


def split_fixed_width(lines: DataFrame, layout=FIXED_WIDTH_LAYOUT,
                      value: str = "value", source_file: str = "source_file") -> DataFrame:
    """Cut fixed-width lines into trimmed string fields with real nulls, one select.

    Positions are 1-based and counted in characters; a field past the end of a short
    line is empty and so becomes null. Characters beyond the layout are ignored. Only
    the space character is trimmed, so tabs and carriage returns inside a field stay.
    """
    fields = [
        blank_to_null(trim_spaces(F.substring(F.col(value), start, width))).alias(name)
        for name, start, width in layout
    ]
    return lines.select(*fields, *_lineage(source_file))


def nullify_tokens(rows: DataFrame, fields: list[str] = RAW_FIELDS, token: str = "null",
                   source_file: str = "source_file") -> DataFrame:
    """Delimited rows by header name: the exact token becomes null, other text is kept."""
    return rows.select(*[token_to_null(F.col(f), token).alias(f) for f in fields],
                       *_lineage(source_file))


def rename_by_position(rows: DataFrame, names: list[str] = RAW_FIELDS,
                       source_file: str = "source_file") -> DataFrame:
    """Give the first ``len(names)`` columns the standard names, by position not by name."""
    data_cols = [c for c in rows.columns if c != source_file][: len(names)]
    if len(data_cols) != len(names):
        raise ValueError(f"expected {len(names)} data columns, found {len(data_cols)}")
    return rows.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(data_cols, names)],
                       F.col(source_file))


def ingest_fixed_width_orders(fixed_lines: DataFrame) -> DataFrame:
    """2017 history: fixed-width lines to raw order-line rows."""
    return split_fixed_width(fixed_lines)


def ingest_tsv_orders(tsv_rows: DataFrame) -> DataFrame:
    """2018 history: tab-separated rows by header name, with the null token removed."""
    return nullify_tokens(tsv_rows)


def ingest_csv_orders(csv_rows: DataFrame) -> DataFrame:
    """2019 history: comma-separated rows named by position, with the null token removed."""
    return nullify_tokens(rename_by_position(csv_rows))


def union_batches(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from one side become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def ingest_batched_orders(fixed_lines: DataFrame, tsv_rows: DataFrame,
                          csv_rows: DataFrame) -> DataFrame:
    """All three years of raw history as one lazily evaluated DataFrame."""
    return union_batches(
        ingest_fixed_width_orders(fixed_lines),
        ingest_tsv_orders(tsv_rows),
        ingest_csv_orders(csv_rows),
    )


__all__ = [
    "CSV_HEADER",
    "ingest_batched_orders",
    "ingest_csv_orders",
    "ingest_fixed_width_orders",
    "ingest_tsv_orders",
    "nullify_tokens",
    "rename_by_position",
    "split_fixed_width",
    "union_batches",
]
