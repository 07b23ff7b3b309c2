"""The lake's tables as lazily derived DataFrames.

:class:`LakeFrames` wires raw inputs to the four tables without writing anything, so an
analytic job is one Spark plan from the raw scans to its answer and Catalyst can prune
columns and push filters all the way down. Jobs that must persist tables use
:mod:`orderlake.plans.lake` instead, and can wrap the stored tables in the same class.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from orderlake.plans.ingest import ingest_batched_orders
from orderlake.plans.model import (
    build_line_items,
    build_orders,
    build_products,
    build_sales_reps,
    stream_line_item_rows,
    stream_orders_rows,
)
from orderlake.sources.inputs import RawInputs


@dataclass
class LakeFrames:
    """Tables of the lake. ``orders`` and ``line_items`` hold batch history and streamed rows."""

    raw: DataFrame
    sales_reps: DataFrame
    batch_orders: DataFrame
    stream_orders: DataFrame
    batch_line_items: DataFrame
    stream_line_items: DataFrame
    products: DataFrame
    catalog: DataFrame
    order_files: DataFrame

    @classmethod
    def from_inputs(cls, inputs: RawInputs) -> "LakeFrames":
        raw = ingest_batched_orders(inputs.fixed_lines, inputs.tsv_rows, inputs.csv_rows)
        return cls(
            raw=raw,
            sales_reps=build_sales_reps(raw),
            batch_orders=build_orders(raw),
            stream_orders=stream_orders_rows(inputs.order_files),
            batch_line_items=build_line_items(raw),
            stream_line_items=stream_line_item_rows(inputs.order_files),
            products=build_products(inputs.catalog),
            catalog=inputs.catalog,
            order_files=inputs.order_files,
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self.batch_orders.unionByName(self.stream_orders)

    @cached_property
    def line_items(self) -> DataFrame:
        return self.batch_line_items.unionByName(self.stream_line_items)
