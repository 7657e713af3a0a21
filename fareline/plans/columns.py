"""Mapping from sales roles to the caller's column names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.keys import composite_key
from fareline.functions.names import column, require_columns


@dataclass(frozen=True)
class SalesColumns:
    """Which input column plays each role of a sales table.

    Defaults are the English names; pass e.g. ``SalesColumns(sold_at='Tarih',
    sales='Satış', route='Hat', travel_class='Sınıf', service_type='ServisTipi',
    outbound='Gidiş', inbound='Dönüş')`` for a table with the original headers.
    """

    sold_at: str = "sold_at"
    sales: str = "sales"
    route: str = "route"
    travel_class: str = "travel_class"
    service_type: str = "service_type"
    outbound: str = "outbound"
    inbound: str = "inbound"

    def required(self) -> list[str]:
        return [self.sold_at, self.sales, self.route, self.travel_class, self.service_type]


def sales_roles(df: DataFrame, cols: SalesColumns = SalesColumns(), others: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` to the five report roles under their plain names, and to ``others``.

    The route is taken as stored; if the table has no route column but has
    both stations, it is derived as ``outbound-inbound``. Missing roles raise
    ``ValueError`` before any job runs. The projection also prunes every other
    column from the scan.
    """
    present = set(df.columns)
    if cols.route not in present and {cols.outbound, cols.inbound} <= present:
        route = composite_key(cols.outbound, cols.inbound)
        require_columns(df, [cols.sold_at, cols.sales, cols.travel_class, cols.service_type], "sales table")
    else:
        require_columns(df, cols.required(), "sales table")
        route = column(cols.route)
    return df.select(
        column(cols.sold_at).alias("sold_at"),
        column(cols.sales).alias("sales"),
        route.alias("route"),
        column(cols.travel_class).alias("travel_class"),
        column(cols.service_type).alias("service_type"),
        *[column(name) for name in others],
    )


def with_sale_hour(df: DataFrame, time: str = "sold_at", name: str = "sale_hour") -> DataFrame:
    """Add (or replace) ``name`` with the hour 0-23 of ``time``; NULL for a NULL time."""
    return df.withColumn(name, F.hour(column(time)))
