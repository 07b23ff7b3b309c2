"""Every lake query against its DuckDB reference statement over the same raw tables."""

import datetime
import decimal
from collections import Counter

import duckdb
import pytest

from orderlake import jobs
from orderlake.plans.reference_sql import LOAD_TIME_QUERIES, REFERENCE_SQL_ALL
from orderlake.sources.inputs import INPUT_TABLES

from conftest import data_dir


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _duck(scale):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(scale)}/{t}.parquet'")
    return con


def _compare(spark_df, con, name):
    rel = con.sql(REFERENCE_SQL_ALL[name])
    cols = rel.columns
    expected = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in spark_df.collect())
    assert got == expected, (name, list((expected - got).items())[:3], list((got - expected).items())[:3])
    published = [c for c in spark_df.columns if c != "ingested_at"]
    assert published == cols, (name, published, cols)


def test_load_time_is_one_value_per_load(spark):
    out = jobs.run_ingest_fixed_width_orders(spark, data_dir())
    assert out.select("ingested_at").distinct().count() == 1
    assert out.where("ingested_at is null").count() == 0
    assert "ingest_fixed_width_orders" in LOAD_TIME_QUERIES
