"""Declared schemas of the warehouse tables.

Reading with a declared schema (instead of inferring one) keeps types
stable across files and lets the Parquet reader prune columns early.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


USERS = _fields(
    ("user_id", T.LongType()),
    ("user_name", T.StringType()),
    ("email", T.StringType()),
    ("batch_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("received_at", T.TimestampType()),
)

EMPLOYEES = _fields(
    ("employee_key", T.LongType()),
    ("parent_employee_key", T.LongType()),
    ("employee_national_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("title", T.StringType()),
    ("department_name", T.StringType()),
    ("base_rate", MONEY),
    ("pay_frequency", T.IntegerType()),
    ("hire_date", T.DateType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("status", T.StringType()),
)

PRODUCTS = _fields(
    ("product_key", T.LongType()),
    ("product_alternate_key", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("color", T.StringType()),
    ("size", T.StringType()),
    ("standard_cost", MONEY),
    ("list_price", MONEY),
    ("sell_start_date", T.DateType()),
    ("sell_end_date", T.DateType()),
    ("description", T.StringType()),
)

INTERNET_SALES = _fields(
    ("sales_order_number", T.StringType()),
    ("sales_order_line_number", T.IntegerType()),
    ("product_key", T.LongType()),
    ("customer_key", T.LongType()),
    ("order_date", T.TimestampType()),
    ("ship_date", T.TimestampType()),
    ("order_quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("sales_amount", MONEY),
    ("total_product_cost", MONEY),
    ("carrier_tracking_number", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

PROSPECTIVE_BUYERS = _fields(
    ("prospective_buyer_key", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email_address", T.StringType()),
    ("birth_date", T.DateType()),
    ("marital_status", T.StringType()),
    ("gender", T.StringType()),
    ("yearly_income", MONEY),
    ("total_children", T.IntegerType()),
    ("number_children_at_home", T.IntegerType()),
    ("education", T.StringType()),
    ("occupation", T.StringType()),
    ("house_owner_flag", T.IntegerType()),
    ("number_cars_owned", T.IntegerType()),
    ("address_line1", T.StringType()),
    ("city", T.StringType()),
    ("state_province_code", T.StringType()),
    ("postal_code", T.StringType()),
    ("phone", T.StringType()),
)

_BY_NAME = {
    "users": USERS,
    "employees": EMPLOYEES,
    "products": PRODUCTS,
    "internet_sales": INTERNET_SALES,
    "prospective_buyers": PROSPECTIVE_BUYERS,
}


def schema_for(table: str) -> T.StructType | None:
    """The declared schema of a warehouse table, or None if it has none."""
    return _BY_NAME.get(table)
