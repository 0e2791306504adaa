"""Fixed schemas and declared column widths of the feeds and tables.

Feeds bind by position and arrive as text; every width below is a number of
characters that a value may hold in the table it enters.
"""

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Order feed fields in export order (row number first, then the 24 text fields).
ORDER_FEED_FIELDS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "postal_code", "city", "state", "country",
    "region", "market", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
    "shipping_cost", "order_priority",
]

ORDER_FEED_SCHEMA = StructType(
    [StructField("row_id", LongType())]
    + [StructField(name, StringType()) for name in ORDER_FEED_FIELDS[1:]]
)

RETURN_FEED_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("returned", "order_id", "region")]
)

# Character widths of the raw order-feed columns; unlisted text columns hold 50.
ORDER_FEED_WIDTHS = {
    "order_id": 30, "customer_id": 20, "postal_code": 20, "product_id": 40,
    "ship_mode": 40, "customer_name": 100, "sub_category": 100,
    "product_name": 200, "order_date": 20, "ship_date": 20, "sales": 30,
    "quantity": 30, "discount": 30, "profit": 30, "shipping_cost": 30,
    "order_priority": 30,
}
DEFAULT_FEED_WIDTH = 50


def feed_width(column: str) -> int:
    return ORDER_FEED_WIDTHS.get(column, DEFAULT_FEED_WIDTH)


# Feed field -> column name in the typed staging table.
FEED_RENAMES = {"order_id": "order_code", "customer_id": "customer_code",
                "product_id": "product_code"}

# Fact extract layout, in file order.
FACT_EXTRACT_FIELDS = [
    "order_code", "order_date", "ship_date", "customer_code", "product_code",
    "region", "country", "state", "city", "postal_code", "market",
    "order_priority", "ship_mode", "quantity", "discount", "sales", "profit",
    "shipping_cost", "returned_flag", "src_tbl_last_dt",
]
FACT_EXTRACT_SCHEMA = StructType([StructField(n, StringType()) for n in FACT_EXTRACT_FIELDS])

# Widths of fact staging text columns; unlisted text columns hold 100.
FACT_STAGING_WIDTHS = {
    "order_code": 40, "customer_code": 20, "product_code": 30,
    "postal_code": 20, "order_priority": 20, "ship_mode": 50,
    "returned_flag": 1,
}
FACT_STAGING_DEFAULT_WIDTH = 100
FACT_PRIORITY_WIDTH = 10

CUSTOMER_EXTRACT_FIELDS = ["customer_id", "customer_code", "customer_name",
                           "segment_name", "tbl_last_dt"]
PRODUCT_EXTRACT_FIELDS = ["product_id", "product_code", "product_name",
                          "subcategory_name", "category_name", "tbl_last_dt"]
ADDRESS_EXTRACT_FIELDS = ["address_id", "region", "country", "state", "city",
                          "postal_code", "market", "tbl_last_dt"]

# Dimension staging widths (characters).
CUSTOMER_WIDTHS = {"customer_code": 20, "customer_name": 50, "segment_name": 50}
PRODUCT_WIDTHS = {"product_code": 30, "product_name": 255,
                  "subcategory_name": 100, "category_name": 100}
ADDRESS_WIDTHS = {"region": 100, "country": 100, "state": 100, "city": 100,
                  "postal_code": 20, "market": 100}

# Fact table columns in stored order.
FACT_COLUMNS = [
    "fact_id", "order_code", "order_priority", "ship_mode", "order_date_id",
    "ship_date_id", "customer_id", "product_id", "address_id", "quantity",
    "discount", "sales", "profit", "shipping_cost", "returned_flag",
    "tbl_last_dt",
]
# Columns a fact merge overwrites on a match (all but the id and the merge key).
FACT_MERGE_UPDATES = [c for c in FACT_COLUMNS if c not in ("fact_id", "order_code", "product_id")]

ORDER_LINE_COLUMNS = ["order_id", "product_id", "order_code", "product_code",
                      "quantity", "discount", "sales", "profit",
                      "shipping_cost", "tbl_last_dt"]
MEASURES = ["quantity", "discount", "sales", "profit", "shipping_cost"]

GEO_PARTS = ["city", "state", "country", "region", "market", "postal_code"]

FACT_SCHEMA_DDL = (
    "fact_id bigint, order_code string, order_priority string, ship_mode string, "
    "order_date_id int, ship_date_id int, customer_id bigint, product_id bigint, address_id bigint, "
    "quantity int, discount decimal(5,2), sales decimal(12,2), profit decimal(12,2), "
    "shipping_cost decimal(12,2), returned_flag string, tbl_last_dt timestamp_ntz")

# Order periods of the fact: (name, exclusive upper bound of order_date_id); the last catches the rest.
FACT_PERIODS = [("p_2012", 20130000), ("p_2013", 20140000), ("p_2014", 20150000), ("p_2015", 20160000)]
FACT_LAST_PERIOD = "p_max"
