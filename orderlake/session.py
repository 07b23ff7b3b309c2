"""A SparkSession configured for the lake's jobs.

Adaptive execution re-plans joins and shuffles from measured sizes: small join sides
become broadcasts, skewed partitions (a hot rep or product) are split, and small
shuffle partitions are coalesced. Time zone is UTC so that displayed instants match the
UTC month keys; the jobs compute those keys in UTC whatever the session zone.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "orderlake", master: str | None = None,
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Get or create a session with the lake's defaults; ``extra`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    master = master or os.environ.get("ORDERLAKE_MASTER")
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
