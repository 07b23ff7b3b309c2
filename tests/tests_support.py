"""Row builders shared by tests."""

from pyspark.sql import functions as F

from orderlake.schemas import RAW_FIELDS


def raw_rows(spark, rows):
    """Raw order-line rows (19 strings + lineage) from dicts of field values."""
    full = [{**{f: None for f in RAW_FIELDS}, "ingest_file_name": "f1", **r} for r in rows]
    schema = ", ".join(f"{f} string" for f in RAW_FIELDS) + ", ingest_file_name string"
    df = spark.createDataFrame(
        [tuple(r[c] for c in RAW_FIELDS + ["ingest_file_name"]) for r in full], schema)
    return df.withColumn("ingested_at", F.current_timestamp())
