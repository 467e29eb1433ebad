"""Declared schemas of the source tables, the warehouse, the customer report and its load log.

Sources are read with these schemas instead of inferring them, so that a source system that
changes a type is caught at the scan and not three joins later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
AVG_MONEY = T.DecimalType(10, 2)
MEDIAN_DAYS = T.DecimalType(10, 1)
TOTAL_MONEY = T.DecimalType(25, 2)


def _fields(*specs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, dtype, True) for name, dtype in specs]


ORDER_FIELDS = _fields(
    ("order_id", T.LongType()),
    ("order_created_date", T.DateType()),
    ("order_completion_date", T.DateType()),
    ("order_status", T.StringType()),
)
CRAFTSMAN_FIELDS = _fields(
    ("craftsman_id", T.LongType()),
    ("craftsman_name", T.StringType()),
    ("craftsman_address", T.StringType()),
    ("craftsman_birthday", T.DateType()),
    ("craftsman_email", T.StringType()),
)
PRODUCT_FIELDS = _fields(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("product_description", T.StringType()),
    ("product_type", T.StringType()),
    ("product_price", MONEY),
)
CUSTOMER_FIELDS = _fields(
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("customer_address", T.StringType()),
    ("customer_birthday", T.DateType()),
    ("customer_email", T.StringType()),
)
UPDATED_AT = T.StructField("updated_at", T.TimestampNTZType(), True)


def _pick(fields: list[T.StructField], *names: str) -> list[T.StructField]:
    by_name = {f.name: f for f in fields}
    return [by_name[n] for n in names]


# The common order record that every source is reduced to: 19 columns in this order.
RECORD = T.StructType(ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + CUSTOMER_FIELDS)
RECORD_COLUMNS = RECORD.fieldNames()

# The eight source tables, as their systems deliver them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "wide_orders": T.StructType(RECORD.fields + [UPDATED_AT]),
    "master_products": T.StructType(CRAFTSMAN_FIELDS + PRODUCT_FIELDS),
    "master_orders": T.StructType(
        ORDER_FIELDS
        + _pick(CRAFTSMAN_FIELDS, "craftsman_id")
        + _pick(PRODUCT_FIELDS, "product_id")
        + CUSTOMER_FIELDS
        + [UPDATED_AT]
    ),
    "shop_orders": T.StructType(
        ORDER_FIELDS
        + PRODUCT_FIELDS
        + _pick(CRAFTSMAN_FIELDS, "craftsman_id")
        + _pick(CUSTOMER_FIELDS, "customer_id")
        + [UPDATED_AT]
    ),
    "shop_craftsmen": T.StructType(CRAFTSMAN_FIELDS),
    "shop_customers": T.StructType(CUSTOMER_FIELDS),
    "ext_orders": T.StructType(
        ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + _pick(CUSTOMER_FIELDS, "customer_id") + [UPDATED_AT]
    ),
    "ext_customers": T.StructType(CUSTOMER_FIELDS),
}
ORDER_TABLES = ("wide_orders", "master_orders", "shop_orders", "ext_orders")
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Natural keys: identity across source systems, compared exactly.
CUSTOMER_KEY = ["customer_name", "customer_email"]
CRAFTSMAN_KEY = ["craftsman_name", "craftsman_email"]
PRODUCT_KEY = ["product_name", "product_description", "product_price"]
FACT_NATURAL_KEY = CUSTOMER_KEY + CRAFTSMAN_KEY + PRODUCT_KEY + ["order_created_date"]
# A record is valid when every part of the three natural keys is present.
REQUIRED_FOR_VALID = CUSTOMER_KEY + CRAFTSMAN_KEY + PRODUCT_KEY

LOAD_DTTM = T.StructField("load_dttm", T.TimestampNTZType(), True)

D_CUSTOMER = T.StructType(CUSTOMER_FIELDS + [LOAD_DTTM])
D_CRAFTSMAN = T.StructType(CRAFTSMAN_FIELDS + [LOAD_DTTM])
D_PRODUCT = T.StructType(PRODUCT_FIELDS + [LOAD_DTTM])
F_ORDER = T.StructType(
    _fields(
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("craftsman_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_created_date", T.DateType()),
        ("order_completion_date", T.DateType()),
        ("order_status", T.StringType()),
    )
    + [LOAD_DTTM]
)
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "d_customer": D_CUSTOMER,
    "d_craftsman": D_CRAFTSMAN,
    "d_product": D_PRODUCT,
    "f_order": F_ORDER,
}
REJECTS = T.StructType(RECORD.fields + [T.StructField("missing", T.ArrayType(T.StringType(), False), False)])


def _described(name: str, dtype: T.DataType, comment: str, nullable: bool = False) -> T.StructField:
    return T.StructField(name, dtype, nullable, metadata={"comment": comment})


def _monthly_report(party: str, partner: str) -> T.StructType:
    """One row per ``party`` and month; ``partner`` is the other side of an order. Only the median may be null."""
    return T.StructType(
        [
            _described(f"{party}_id", T.LongType(), f"{party} surrogate key"),
            _described(f"{party}_name", T.StringType(), f"{party} name"),
            _described(f"{party}_address", T.StringType(), f"{party} address"),
            _described(f"{party}_birthday", T.DateType(), f"{party} birthday"),
            _described(f"{party}_email", T.StringType(), f"{party} email"),
            _described(f"{party}_money", MONEY, "sum of prices of the month's orders, any status"),
            _described("platform_money", T.LongType(), f"10% of {party}_money, rounded half away from zero"),
            _described("count_order", T.LongType(), "orders created in the month"),
            _described("avg_price_order", AVG_MONEY, "mean order price, rounded half away from zero"),
            _described("median_time_order_completed", MEDIAN_DAYS, "median days from creation to completion", True),
            _described("top_product_category", T.StringType(), f"category of most of the {party}'s orders"),
            _described(f"top_{partner}", T.LongType(), f"key of the {partner} in most of the {party}'s orders"),
            _described("count_order_created", T.LongType(), "orders in status created"),
            _described("count_order_in_progress", T.LongType(), "orders in status in progress"),
            _described("count_order_delivery", T.LongType(), "orders in status delivery"),
            _described("count_order_done", T.LongType(), "orders in status done"),
            _described("count_order_not_done", T.LongType(), "orders in any non-null status but done"),
            _described("report_period", T.StringType(), "creation month, yyyy-MM"),
        ]
    )


REPORT = _monthly_report("customer", "craftsman")
CRAFTSMAN_REPORT = _monthly_report("craftsman", "customer")
REPORT_COLUMNS = REPORT.fieldNames()
# The stored reports ("marts") give each row an identity.
_ROW_ID = _described("id", T.LongType(), "row identity")
MART = T.StructType([_ROW_ID, *REPORT.fields])
CRAFTSMAN_MART = T.StructType([_ROW_ID, *CRAFTSMAN_REPORT.fields])
MART_COLUMNS = MART.fieldNames()
LOAD_LOG = T.StructType(
    [
        _described("id", T.LongType(), "row identity"),
        _described("load_dttm", T.TimestampNTZType(), "newest change processed by the refresh"),
    ]
)
MART_NULLABLE = {"median_time_order_completed"}
MART_KEY = ["customer_id", "report_period"]


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types.

    Integral targets are rounded first, so that a value such as 20.5 becomes 21 as a database
    insert would store it, instead of Spark's truncating cast to 20.
    """
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        source_type = df.schema[field.name].dataType
        integral = isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType))
        if integral and isinstance(source_type, (T.DecimalType, T.DoubleType, T.FloatType)):
            col = F.round(col, 0)
        cols.append(col.cast(field.dataType).alias(field.name, metadata=field.metadata))
    return df.select(*cols)
