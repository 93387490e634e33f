"""Declared schemas of the raw extracts.

Each table lists its columns with Spark types (Spark SQL DDL) and, where the source
guarantees it, the columns whose equality marks two rows as exact copies.  Deduplicating
on those columns is the same as deduplicating whole rows, but shuffles far less data
(``order_header.comment`` alone can be several KB per row).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Spark SQL type names used by the raw extracts.
_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
          "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(), "date": T.DateType()}


def columns_of(ddl: str) -> T.StructType:
    """A flat schema from its DDL, which needs no session."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in map(str.split, ddl.split(","))])


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    copy_key: tuple[str, ...] | None = None   # equal on these columns means an exact copy
    key: tuple[str, ...] | None = None        # declared unique key after deduplication

    @property
    def schema(self) -> T.StructType:
        return columns_of(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


RAW_TABLES: dict[str, TableSpec] = {spec.name: spec for spec in [
    TableSpec("territory",
              "territory_id int, territory_name string, country_code string, "
              "region_group string, currency_code string",
              copy_key=("territory_id",), key=("territory_id",)),
    TableSpec("product_subcategory",
              "subcategory_id int, subcategory_name string, category_id int, category_name string",
              copy_key=("subcategory_id",), key=("subcategory_id",)),
    TableSpec("product",
              "product_id int, product_number string, name string, subcategory_id int, color string, "
              "size string, weight double, weight_unit string, standard_cost double, list_price double, "
              "sell_start timestamp_ntz, sell_end timestamp_ntz",
              copy_key=("product_id",), key=("product_id",)),
    TableSpec("sales_person",
              "sales_person_id int, manager_id int, full_name string, territory_id int, "
              "hire_date timestamp_ntz, commission_pct double",
              copy_key=("sales_person_id",), key=("sales_person_id",)),
    TableSpec("quota_history",
              "sales_person_id int, quarter_start timestamp_ntz, quota_amount double, recorded_at timestamp_ntz",
              copy_key=("sales_person_id", "quarter_start", "recorded_at")),
    TableSpec("currency_rate",
              "rate_date timestamp_ntz, from_currency string, to_currency string, "
              "average_rate double, end_of_day_rate double",
              copy_key=("rate_date", "to_currency")),
    TableSpec("customer_account",
              "customer_id bigint, account_number string, customer_type string, first_name string, "
              "last_name string, store_name string, email string, phone string, territory_id int, "
              "birth_date timestamp_ntz, yearly_income string, gender string, email_promotion int, "
              "created_at timestamp_ntz, modified_at timestamp_ntz",
              copy_key=("customer_id",), key=("customer_id",)),
    TableSpec("account_update",
              "update_id bigint, customer_id bigint, changed_at timestamp_ntz, seq bigint, "
              "territory_id int, email string, yearly_income string, received_at timestamp_ntz",
              copy_key=("update_id",), key=("update_id",)),
    TableSpec("order_header",
              "order_id bigint, order_number string, revision int, customer_id bigint, sales_person_id int, "
              "territory_id int, online_order boolean, status int, order_date timestamp_ntz, "
              "due_date timestamp_ntz, ship_date timestamp_ntz, ship_method string, currency_code string, "
              "subtotal double, tax_amt double, freight double, total_due double, comment string, "
              "extracted_at timestamp_ntz",
              copy_key=("order_id", "revision"), key=("order_id", "revision")),
    TableSpec("order_line",
              "line_id bigint, order_id bigint, revision int, line_no int, product_id int, order_qty int, "
              "unit_price double, unit_price_discount double, line_total double, carrier_tracking string, "
              "extracted_at timestamp_ntz",
              copy_key=("line_id", "revision"), key=("line_id", "revision")),
    TableSpec("feed_file",
              "file_name string, received_at timestamp_ntz, content string",
              copy_key=("file_name", "received_at")),
]}

# The eleven raw extracts in load order: reference data first, then the growing tables.
RAW_TABLE_NAMES: tuple[str, ...] = tuple(RAW_TABLES)
