"""Table specs: the declared schema of each source table.

A spec says what the source database declares about a table: column types,
which columns are required, declared text widths and numeric ranges, the
primary key and the foreign keys.  Spark's parquet tables enforce none of
these rules, so the audit operators check them as jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    width: int | None = None          # declared varchar width, in characters
    declared: str = ""                # the source's type as written, e.g. 'smallint'


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    charset: str = "latin1"

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def text_columns(self) -> list[str]:
        return [c.name for c in self.columns if isinstance(c.dtype, T.StringType)]


S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
MONEY = T.DecimalType(10, 2)


def _c(name, dtype, required=False, width=None, declared=""):
    return Column(name, dtype, required, width, declared)


CUSTOMERS = TableSpec(
    "customers",
    (
        _c("customer_number", L, True, declared="bigint"),
        _c("customer_name", S, True, 50),
        _c("contact_last_name", S, True, 50),
        _c("contact_first_name", S, True, 50),
        _c("phone", S, True, 50),
        _c("address_line1", S, True, 50),
        _c("address_line2", S, False, 50),
        _c("city", S, True, 50),
        _c("state", S, False, 50),
        _c("postal_code", S, False, 15),
        _c("country", S, True, 50),
        _c("sales_rep_employee_number", L, False, declared="bigint"),
        _c("credit_limit", MONEY, False, declared="decimal(10,2)"),
    ),
    key=("customer_number",),
    foreign_keys=(ForeignKey("sales_rep_employee_number", "employees", "employee_number"),),
)

EMPLOYEES = TableSpec(
    "employees",
    (
        _c("employee_number", L, True, declared="bigint"),
        _c("last_name", S, True, 50),
        _c("first_name", S, True, 50),
        _c("extension", S, True, 10),
        _c("email", S, True, 100),
        _c("office_code", S, True, 10),
        _c("reports_to", L, False, declared="bigint"),
        _c("job_title", S, True, 50),
    ),
    key=("employee_number",),
    foreign_keys=(
        ForeignKey("reports_to", "employees", "employee_number"),
        ForeignKey("office_code", "offices", "office_code"),
    ),
)

OFFICES = TableSpec(
    "offices",
    (
        _c("office_code", S, True, 10),
        _c("city", S, True, 50),
        _c("phone", S, True, 50),
        _c("address_line1", S, True, 50),
        _c("address_line2", S, False, 50),
        _c("state", S, False, 50),
        _c("country", S, True, 50),
        _c("postal_code", S, True, 15),
        _c("territory", S, True, 10),
    ),
    key=("office_code",),
)

ORDER_HEADERS = TableSpec(
    "order_headers",
    (
        _c("order_number", L, True, declared="bigint"),
        _c("order_date", D, True, declared="date"),
        _c("required_date", D, True, declared="date"),
        _c("shipped_date", D, False, declared="date"),
        _c("status", S, True, 15),
        _c("comments", S, False, declared="text"),
        _c("customer_number", L, True, declared="bigint"),
        _c("extracted_at", T.TimestampNTZType(), True),
    ),
    key=("order_number",),
    foreign_keys=(ForeignKey("customer_number", "customers", "customer_number"),),
)

ORDERDETAILS = TableSpec(
    "orderdetails",
    (
        _c("order_number", L, True, declared="bigint"),
        _c("product_code", S, True, 15),
        _c("quantity_ordered", I, True, declared="int"),
        _c("price_each", MONEY, True, declared="decimal(10,2)"),
        _c("order_line_number", T.ShortType(), True, declared="smallint"),
    ),
    key=("order_number", "product_code"),
    foreign_keys=(
        ForeignKey("order_number", "order_headers", "order_number"),
        ForeignKey("product_code", "products", "product_code"),
    ),
)

PAYMENTS = TableSpec(
    "payments",
    (
        _c("customer_number", L, True, declared="bigint"),
        _c("check_number", S, True, 50),
        _c("payment_date", D, True, declared="date"),
        _c("amount", MONEY, True, declared="decimal(10,2)"),
    ),
    key=("customer_number", "check_number"),
    foreign_keys=(ForeignKey("customer_number", "customers", "customer_number"),),
)

PRODUCTLINES = TableSpec(
    "productlines",
    (
        _c("product_line", S, True, 50),
        _c("text_description", S, False, 4000),
        _c("html_description", S, False, declared="mediumtext"),
        _c("image", T.BinaryType(), False, declared="mediumblob"),
    ),
    key=("product_line",),
)

PRODUCTS = TableSpec(
    "products",
    (
        _c("product_code", S, True, 15),
        _c("product_name", S, True, 70),
        _c("product_line", S, True, 50),
        _c("product_scale", S, True, 10),
        _c("product_vendor", S, True, 50),
        _c("product_description", S, True, declared="text"),
        _c("quantity_in_stock", I, True, declared="smallint"),
        _c("buy_price", MONEY, True, declared="decimal(10,2)"),
        _c("msrp", MONEY, True, declared="decimal(10,2)"),
    ),
    key=("product_code",),
    foreign_keys=(ForeignKey("product_line", "productlines", "product_line"),),
)

# The eight source tables, in the order reports list them.
SOURCE_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (CUSTOMERS, EMPLOYEES, OFFICES, ORDER_HEADERS, ORDERDETAILS, PAYMENTS,
              PRODUCTLINES, PRODUCTS)
}

# Source-database names of the typed tables where they differ (the source
# calls the order headers table `orders`).
SOURCE_NAME = {"order_headers": "orders"}
