"""Schema definitions for the shop's tables.

Operators require only the columns they reference and pass the rest through, so these schemas
apply only at ingestion: when reading files, table directories and streams.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_WHOLE = LongType()
_NUMBER = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_ORDERS = _build_schema(
    line_no=_WHOLE,
    order_id=_WHOLE,
    customer_id=_WHOLE,
    product_id=_WHOLE,
    order_date=_TEXT,
    quantity=_TEXT,
    status=_TEXT,
    selling_price=_NUMBER,
    unit_price=_TEXT,
    discount_pct=_TEXT,
    revenue=_NUMBER,
    region_hint=_TEXT,
    received_at=_TIME,
)

ORDERS = _build_schema(
    order_id=_WHOLE,
    customer_id=_WHOLE,
    product_id=_WHOLE,
    order_date=_TIME,
    quantity=_NUMBER,
    status=_TEXT,
    selling_price=_NUMBER,
    unit_price=_NUMBER,
    discount_pct=_NUMBER,
    revenue=_NUMBER,
    region_hint=_TEXT,
)

RAW_CUSTOMERS = _build_schema(
    customer_id=_WHOLE,
    customer_name=_TEXT,
    region=_TEXT,
    segment=_TEXT,
    signup_date=_TEXT,
)

PRODUCTS = _build_schema(
    product_id=_WHOLE,
    product_name=_TEXT,
    category=_TEXT,
    cost=_NUMBER,
    selling_price=_NUMBER,
)

INVENTORY = _build_schema(
    product_id=_WHOLE,
    current_stock=_WHOLE,
    reorder_point=_WHOLE,
    lead_time_days=_WHOLE,
    product_name=_TEXT,
)

CSV_LINES = _build_schema(line_no=_WHOLE, file_id=_WHOLE, line_text=_TEXT)


class Shop(NamedTuple):
    """The four tables written by the load job and read by the report job."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    inventory: DataFrame
