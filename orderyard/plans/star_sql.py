"""Reference SQL (DuckDB dialect) stating what the extract staging, the star's
dimensions, key resolution, the fact and its incremental refresh return, over
the raw extract tables registered as views under their own names."""

from orderyard.plans.model_sql import _blank, _text
from orderyard.schemas import (
    ADDRESS_EXTRACT_FIELDS, ADDRESS_WIDTHS, CUSTOMER_EXTRACT_FIELDS, CUSTOMER_WIDTHS,
    FACT_STAGING_DEFAULT_WIDTH, FACT_STAGING_WIDTHS, PRODUCT_EXTRACT_FIELDS, PRODUCT_WIDTHS)

_NUMBER = r"' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *'"
_STAMP_RE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_AS_OF = "TIMESTAMP '2024-01-01 00:00:00'"
_INC_AS_OF = "TIMESTAMP '2024-01-02 00:00:00'"


def _stamp(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, {_STAMP_RE}) "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")


def _iso(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def _long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({x}, ' ') AS BIGINT) END"


def _reasons(labels) -> str:
    return "concat_ws('; ', " + ", ".join(f"CASE WHEN {c} THEN '{l}' END" for c, l in labels) + ")"


def _scan(table: str, fields: list[str], widths: dict[str, int]) -> str:
    id_col, text = fields[0], fields[1:-1]
    parsed = (f"SELECT {id_col} AS source_id, {_long(id_col)} AS _id, "
              + ", ".join(f"{_text(c)} AS _{c}" for c in text)
              + f", {_blank('tbl_last_dt')} AS _b_stamp, {_stamp('tbl_last_dt')} AS _stamp FROM {table}")
    labels = [("_id IS NULL", f"bad {id_col}"), ("(NOT _b_stamp AND _stamp IS NULL)", "bad tbl_last_dt")]
    labels += [(f"coalesce(length(_{c}) > {w}, false)", f"too wide {c}") for c, w in widths.items()]
    reason = _reasons(labels)
    cols = ", ".join([f"CASE WHEN _r = '' THEN _id END AS {id_col}"]
                     + [f"CASE WHEN _r = '' THEN _{c} END AS {c}" for c in text]
                     + ["CASE WHEN _r = '' THEN _stamp END AS tbl_last_dt"])
    return (f"SELECT source_id, {cols}, _r = '' AS accepted, CASE WHEN _r <> '' THEN _r END AS reject_reason "
            f"FROM (SELECT *, {reason} AS _r FROM ({parsed}))")


_FACT_TEXT = ["order_code", "customer_code", "product_code", "region", "country", "state", "city",
              "postal_code", "market", "order_priority", "ship_mode", "returned_flag"]
_FACT_PARSED = [
    ("order_date", _iso("order_date")), ("ship_date", _iso("ship_date")),
    ("src_tbl_last_dt", _stamp("src_tbl_last_dt")),
    ("quantity", "CASE WHEN regexp_full_match(quantity, ' *[0-9]+ *') THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END"),
    ("discount", f"CASE WHEN regexp_full_match(discount, {_NUMBER}) THEN TRY_CAST(trim(discount, ' ') AS DECIMAL(5,2)) END"),
] + [(m, f"CASE WHEN regexp_full_match({m}, {_NUMBER}) THEN TRY_CAST(trim({m}, ' ') AS DECIMAL(12,2)) END")
     for m in ("sales", "profit", "shipping_cost")]
_STAGED = ["order_code", "product_code", "order_date", "ship_date", "customer_code", "region", "country",
           "state", "city", "postal_code", "market", "order_priority", "ship_mode", "quantity", "discount",
           "sales", "profit", "shipping_cost", "returned_flag", "src_tbl_last_dt"]


def _stage_facts(table: str) -> str:
    parsed = ("SELECT " + ", ".join(f"{_text(c)} AS _{c}" for c in _FACT_TEXT) + ", "
              + ", ".join(f"{_blank(c)} AS _b_{c}, {expr} AS _{c}" for c, expr in _FACT_PARSED)
              + f" FROM {table}")
    labels = [(f"(NOT _b_{c} AND _{c} IS NULL)", f"bad {c}") for c, _ in _FACT_PARSED]
    labels += [(f"coalesce(length(_{c}) > {FACT_STAGING_WIDTHS.get(c, FACT_STAGING_DEFAULT_WIDTH)}, false)",
                f"too wide {c}") for c in _FACT_TEXT]
    cols = ", ".join(f"_{c} AS {c}" if c in ("order_code", "product_code")
                     else f"CASE WHEN _r = '' THEN _{c} END AS {c}" for c in _STAGED)
    return (f"SELECT {cols}, _r = '' AS accepted, CASE WHEN _r <> '' THEN _r END AS reject_reason "
            f"FROM (SELECT *, {_reasons(labels)} AS _r FROM ({parsed}))")


def _dim(scan: str, fields: list[str], required: list[str]) -> str:
    cols = ", ".join(fields[:-1])
    cond = " AND ".join(f"{c} IS NOT NULL" for c in required)
    return f"SELECT {cols}, coalesce(tbl_last_dt, {_AS_OF}) AS tbl_last_dt FROM {scan} WHERE accepted AND {cond}"


def _resolve(staged: str, p: str = "") -> str:
    addr = " AND ".join(f"a.{c} = s.{c}" for c in ("region", "country", "state", "city", "market"))
    return (
        f"SELECT s.*, c.customer_id, p.product_id, a.address_id, "
        f"CAST(year(s.order_date) * 10000 + month(s.order_date) * 100 + day(s.order_date) AS INTEGER) AS order_date_id, "
        f"CAST(year(s.ship_date) * 10000 + month(s.ship_date) * 100 + day(s.ship_date) AS INTEGER) AS ship_date_id, "
        f"(c.customer_id IS NOT NULL AND p.product_id IS NOT NULL AND a.address_id IS NOT NULL "
        f"AND s.order_date IS NOT NULL) AS resolved FROM {staged} s "
        f"LEFT JOIN (SELECT customer_code, min(customer_id) AS customer_id FROM {p}dim_customer GROUP BY 1) c "
        f"ON c.customer_code = s.customer_code "
        f"LEFT JOIN (SELECT product_code, min(product_id) AS product_id FROM {p}dim_product GROUP BY 1) p "
        f"ON p.product_code = s.product_code "
        f"LEFT JOIN (SELECT region, country, state, city, market, postal_code, min(address_id) AS address_id "
        f"FROM {p}dim_ship_address GROUP BY ALL) a ON {addr} AND a.postal_code IS NOT DISTINCT FROM s.postal_code "
        f"WHERE s.accepted")


_FACT_VALUES = ("order_code, order_priority, ship_mode, order_date_id, ship_date_id, customer_id, product_id, "
                "address_id, quantity, discount, sales, profit, shipping_cost, returned_flag")


def _source(resolved: str, as_of: str) -> str:
    return (f"SELECT {_FACT_VALUES}, coalesce(src_tbl_last_dt, {as_of}) AS tbl_last_dt FROM {resolved} "
            f"WHERE resolved AND coalesce(length(order_priority) <= 10, true)")


def star_ctes(customer: str, product: str, address: str, fact: str, prefix: str = "") -> str:
    """The staging, dimension and fact chain over four extract relations, CTE names prefixed."""
    p = prefix
    return ", ".join([
        f"{p}stg_customer AS ({_scan(customer, CUSTOMER_EXTRACT_FIELDS, CUSTOMER_WIDTHS)})",
        f"{p}stg_product AS ({_scan(product, PRODUCT_EXTRACT_FIELDS, PRODUCT_WIDTHS)})",
        f"{p}stg_address AS ({_scan(address, ADDRESS_EXTRACT_FIELDS, ADDRESS_WIDTHS)})",
        f"{p}fact_staging AS ({_stage_facts(fact)})",
        f"{p}dim_customer AS ({_dim(p + 'stg_customer', CUSTOMER_EXTRACT_FIELDS, ['customer_code', 'customer_name', 'segment_name'])})",
        f"{p}dim_product AS ({_dim(p + 'stg_product', PRODUCT_EXTRACT_FIELDS, ['product_code', 'product_name', 'subcategory_name', 'category_name'])})",
        f"{p}dim_ship_address AS ({_dim(p + 'stg_address', ADDRESS_EXTRACT_FIELDS, ['region', 'country', 'state', 'city', 'market'])})",
        f"{p}fact_resolved AS ({_resolve(p + 'fact_staging', p)})",
        f"{p}fact_source AS ({_source(p + 'fact_resolved', _AS_OF)})",
        f"{p}fact AS (SELECT CAST(row_number() OVER (ORDER BY order_code, product_id) AS BIGINT) AS fact_id, * "
        f"FROM {p}fact_source)",
    ])


_DIM_DATE = ("dim_date AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id FROM "
             "(SELECT CAST(DATE '1971-01-01' + INTERVAL (i) DAY AS DATE) AS d FROM range(36600) t(i)))")

STAR_CTES = ", ".join([
    star_ctes("customer_extract", "product_extract", "address_extract", "fact_extract"),
    _DIM_DATE,
    f"inc_staging AS ({_stage_facts('fact_increment')})",
    f"inc_resolved AS ({_resolve('inc_staging')})",
    f"inc_source AS ({_source('inc_resolved', _INC_AS_OF)})",
    "inc_new AS (SELECT (SELECT max(fact_id) FROM fact) + row_number() OVER (ORDER BY order_code, product_id) "
    "AS fact_id, s.* FROM inc_source s WHERE NOT EXISTS (SELECT 1 FROM fact f "
    "WHERE f.order_code = s.order_code AND f.product_id = s.product_id))",
    "refreshed AS (SELECT f.fact_id, s.* FROM fact f JOIN inc_source s ON f.order_code = s.order_code "
    "AND f.product_id = s.product_id UNION ALL SELECT f.* FROM fact f WHERE NOT EXISTS (SELECT 1 FROM inc_source s "
    "WHERE f.order_code = s.order_code AND f.product_id = s.product_id) UNION ALL SELECT * FROM inc_new)",
])


def with_star(select: str) -> str:
    return f"WITH {STAR_CTES} {select}"


_FACT_COLS = ("fact_id, order_code, order_priority, ship_mode, order_date_id, ship_date_id, customer_id, "
              "product_id, address_id, quantity, discount, sales, profit, shipping_cost, returned_flag, tbl_last_dt")

SCANNED_CUSTOMERS = with_star("SELECT * FROM stg_customer")
SCANNED_PRODUCTS = with_star("SELECT * FROM stg_product")
SCANNED_ADDRESSES = with_star("SELECT * FROM stg_address")
STAGED_FACTS = with_star("SELECT * FROM fact_staging")
STAGED_INCREMENT = with_star("SELECT * FROM inc_staging")
DIM_CUSTOMER = with_star("SELECT * FROM dim_customer")
DIM_PRODUCT = with_star("SELECT * FROM dim_product")
DIM_SHIP_ADDRESS = with_star("SELECT * FROM dim_ship_address")
RESOLVED_FACT_KEYS = with_star(
    "SELECT order_code, product_code, customer_id, product_id, address_id, order_date_id, ship_date_id, "
    "resolved FROM fact_resolved")
FACT_ORDER_LINE = with_star(f"SELECT {_FACT_COLS} FROM fact")
FACT_PERIODS = with_star(
    "SELECT order_code, product_id, order_date_id, CASE WHEN order_date_id < 20130000 THEN 'p_2012' "
    "WHEN order_date_id < 20140000 THEN 'p_2013' WHEN order_date_id < 20150000 THEN 'p_2014' "
    "WHEN order_date_id < 20160000 THEN 'p_2015' ELSE 'p_max' END AS order_period FROM fact")
REFRESHED_FACT = with_star(f"SELECT {_FACT_COLS} FROM refreshed")
STAGING_VS_WAREHOUSE_COUNTS = with_star(
    "SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM stg_customer WHERE accepted) AS staging_count, "
    "(SELECT count(*) FROM dim_customer) AS dw_count UNION ALL "
    "SELECT 'dim_product', (SELECT count(*) FROM stg_product WHERE accepted), (SELECT count(*) FROM dim_product) "
    "UNION ALL SELECT 'dim_ship_address', (SELECT count(*) FROM stg_address WHERE accepted), "
    "(SELECT count(*) FROM dim_ship_address) UNION ALL "
    "SELECT 'dim_date', (SELECT count(*) FROM dim_date), (SELECT count(*) FROM dim_date) UNION ALL "
    "SELECT 'fact_order_line', (SELECT count(*) FROM fact_staging WHERE accepted), (SELECT count(*) FROM fact)")
STAGED_SLICE = with_star(
    "SELECT order_code, product_code, city, shipping_cost, count(*) OVER () AS slice_count FROM inc_staging "
    "WHERE accepted AND region = 'Oceania' AND order_priority = 'High' AND city IS NOT DISTINCT FROM "
    "(SELECT city FROM fact_increment ORDER BY order_code, product_code LIMIT 1)")
STAR_SALES_BY_CATEGORY_YEAR = with_star(
    "SELECT p.category_name, CAST(f.order_date_id // 10000 AS INTEGER) AS year, count(*) AS line_count, "
    "CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.sales) AS DECIMAL(22,2)) AS sales, "
    "CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit, CAST(sum(f.shipping_cost) AS DECIMAL(22,2)) AS shipping_cost "
    "FROM refreshed f JOIN dim_product p ON p.product_id = f.product_id GROUP BY 1, 2 ORDER BY 1, 2")


# --- the star loaded from the feeds, through the model's extracts ------------------------

def _stamp_text(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S') AS {c}"


def _feed_star() -> str:
    from orderyard.plans import model_sql as m
    ext = [
        "ext_customer AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id, customer_code, customer_name, "
        f"segment_name, {_stamp_text('tbl_last_dt')} FROM ({m.CUSTOMER_EXTRACT_BODY}))",
        "ext_product AS (SELECT CAST(product_id AS VARCHAR) AS product_id, product_code, product_name, "
        f"subcategory_name, category_name, {_stamp_text('tbl_last_dt')} FROM ({m.PRODUCT_EXTRACT_BODY}))",
        "ext_address AS (SELECT CAST(address_id AS VARCHAR) AS address_id, region, country, state, city, "
        f"postal_code, market, {_stamp_text('tbl_last_dt')} FROM ({m.ADDRESS_EXTRACT_BODY}))",
        f"ext_lines AS (SELECT {m._TEXT_COLUMNS} FROM ({m.ORDER_LINE_EXTRACT_BODY}))",
    ]
    return ", ".join([m.MODEL_CTES] + ext + [star_ctes("ext_customer", "ext_product", "ext_address",
                                                       "ext_lines", "w_"), _DIM_DATE])


FEED_STAR_CTES = _feed_star()

FEED_STAR_FACT = f"WITH {FEED_STAR_CTES} SELECT {_FACT_COLS} FROM w_fact"

MODEL_TO_STAR_TOTALS = f"WITH {FEED_STAR_CTES} " + " UNION ALL ".join(
    f"SELECT '{name}' AS measure, CAST((SELECT {expr} FROM order_product) AS DECIMAL(22,2)) AS model_total, "
    f"CAST((SELECT {expr} FROM w_fact) AS DECIMAL(22,2)) AS star_total, "
    f"CAST((SELECT {expr} FROM order_product) - (SELECT {expr} FROM w_fact) AS DECIMAL(22,2)) AS difference"
    for name, expr in [("lines", "count(*)"), ("quantity", "sum(quantity)"), ("sales", "sum(sales)"),
                       ("profit", "sum(profit)"), ("shipping_cost", "sum(shipping_cost)")])

_RELATIONSHIPS = [
    ("customer.segment_id", "customer", "segment_id", "segment", "segment_id"),
    ("subcategory.category_id", "subcategory", "category_id", "category", "category_id"),
    ("product.subcategory_id", "product", "subcategory_id", "subcategory", "subcategory_id"),
    ("order.customer_id", "orders", "customer_id", "customer", "customer_id"),
    ("order.ship_mode_id", "orders", "ship_mode_id", "ship_mode", "ship_mode_id"),
    ("order.geo_id", "orders", "geo_id", "geo", "geo_id"),
    ("order_product.order_id", "order_product", "order_id", "orders", "order_id"),
    ("order_product.product_id", "order_product", "product_id", "product", "product_id"),
    ("return.order_id", "returns", "order_id", "orders", "order_id"),
    ("fact_order_line.order_date_id", "w_fact", "order_date_id", "dim_date", "date_id"),
    ("fact_order_line.ship_date_id", "w_fact", "ship_date_id", "dim_date", "date_id"),
    ("fact_order_line.customer_id", "w_fact", "customer_id", "w_dim_customer", "customer_id"),
    ("fact_order_line.product_id", "w_fact", "product_id", "w_dim_product", "product_id"),
    ("fact_order_line.address_id", "w_fact", "address_id", "w_dim_ship_address", "address_id"),
]

ORPHAN_COUNTS = f"WITH {FEED_STAR_CTES} " + " UNION ALL ".join(
    f"SELECT '{name}' AS relationship, count(*) AS orphan_count FROM {child} c WHERE c.{fk} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})"
    for name, child, fk, parent, pk in _RELATIONSHIPS)

_INPUTS = ["order_feed", "return_feed", "customer_extract", "product_extract", "address_extract",
           "fact_extract", "fact_increment", "line_deletes"]

INPUT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _INPUTS)

EXTRACT_TABLE_PROFILES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, max({_stamp(c)}) AS latest_stamp FROM {t}"
    for t, c in [("customer_extract", "tbl_last_dt"), ("product_extract", "tbl_last_dt"),
                 ("address_extract", "tbl_last_dt"), ("fact_extract", "src_tbl_last_dt")])

def _with_model_and_star(select: str) -> str:
    from orderyard.plans import model_sql as m
    return f"WITH {m.MODEL_CTES}, {STAR_CTES} {select}"


QUARANTINE_COUNTS = _with_model_and_star(
    "SELECT 'order_feed' AS table_name, (SELECT count(*) FROM order_feed) AS input_rows, "
    "(SELECT count(*) FROM typed WHERE accepted) AS accepted_rows, "
    "(SELECT count(*) FROM typed WHERE NOT accepted) AS rejected_rows UNION ALL " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {raw}) AS input_rows, "
    f"(SELECT count(*) FROM {typed} WHERE accepted) AS accepted_rows, "
    f"(SELECT count(*) FROM {typed} WHERE NOT accepted) AS rejected_rows"
    for name, raw, typed in [("customer_extract", "customer_extract", "stg_customer"),
                             ("product_extract", "product_extract", "stg_product"),
                             ("address_extract", "address_extract", "stg_address"),
                             ("fact_extract", "fact_extract", "fact_staging"),
                             ("fact_increment", "fact_increment", "inc_staging")]))


# --- the star against the corrected model, and after a second delivery --------------------

def _corrected() -> str:
    from orderyard.plans import model_sql as m
    cost = "CASE WHEN s.order_id IS NULL THEN l.shipping_cost ELSE CAST(round(l.shipping_cost * 1.10, 2) AS DECIMAL(12,2)) END"
    return (f"{m._SLICE}, corrected AS (SELECT l.order_code, l.product_code, l.quantity, l.discount, l.sales, l.profit, "
            f"{cost} AS shipping_cost FROM order_product l LEFT JOIN slice s ON s.order_id = l.order_id "
            "WHERE NOT EXISTS (SELECT 1 FROM line_deletes d WHERE d.order_id = l.order_code AND d.product_id = l.product_code)), "
            "coded AS (SELECT f.*, p.product_code FROM w_fact f JOIN w_dim_product p ON p.product_id = f.product_id)")


_SAME = " AND ".join(f"f.{c} IS NOT DISTINCT FROM l.{c}" for c in ("quantity", "discount", "sales", "profit", "shipping_cost"))

STAR_DRIFT = (
    f"WITH {FEED_STAR_CTES}, {_corrected()} SELECT coalesce(l.order_code, f.order_code) AS order_code, "
    "coalesce(l.product_code, f.product_code) AS product_code, CASE WHEN f.order_code IS NULL THEN 'only_in_model' "
    "WHEN l.order_code IS NULL THEN 'only_in_star' ELSE 'changed' END AS status, "
    "CAST(coalesce(l.sales, 0) - coalesce(f.sales, 0) AS DECIMAL(13,2)) AS sales_difference, "
    "CAST(coalesce(l.shipping_cost, 0) - coalesce(f.shipping_cost, 0) AS DECIMAL(13,2)) AS shipping_cost_difference "
    "FROM coded f FULL JOIN corrected l ON l.order_code = f.order_code AND l.product_code = f.product_code "
    f"WHERE f.order_code IS NULL OR l.order_code IS NULL OR NOT ({_SAME})")

REPAIRED_FACT = (
    f"WITH {FEED_STAR_CTES}, {_corrected()} SELECT f.fact_id, f.order_code, f.order_priority, f.ship_mode, f.order_date_id, "
    "f.ship_date_id, f.customer_id, f.product_id, f.address_id, l.quantity, l.discount, l.sales, l.profit, l.shipping_cost, "
    f"f.returned_flag, CASE WHEN {_SAME} THEN f.tbl_last_dt ELSE {_INC_AS_OF} END AS tbl_last_dt "
    "FROM coded f JOIN corrected l ON l.order_code = f.order_code AND l.product_code = f.product_code")


def _after_deliveries() -> str:
    """Delivery 1 builds a star of its own; rows of the whole feed's star overwrite it, matched by code."""
    half = "SELECT * FROM main.order_feed WHERE row_id <= (SELECT (min(row_id) + max(row_id)) // 2 FROM main.order_feed)"
    first = f"WITH order_feed AS ({half}), {FEED_STAR_CTES} SELECT"
    place = " AND ".join(f"a.{c} = s.{c}" for c in ("region", "country", "state", "city", "market"))
    values = ("order_date_id, ship_date_id, customer_code, region, city, order_priority, ship_mode, quantity, discount, sales, "
              "profit, shipping_cost, returned_flag")
    number = "CAST(year(s.{0}) * 10000 + month(s.{0}) * 100 + day(s.{0}) AS INTEGER) AS {0}_id"
    return ", ".join([
        FEED_STAR_CTES,
        f"first_customer AS ({first} customer_code, customer_name FROM w_dim_customer)",
        f"first_product AS ({first} product_code, product_name FROM w_dim_product)",
        f"first_place AS ({first} region, country, state, city, market, postal_code FROM w_dim_ship_address)",
        f"first_fact AS ({first} f.*, p.product_code, c.customer_code, a.region, a.city FROM w_fact f "
        "JOIN w_dim_product p USING (product_id) JOIN w_dim_customer c USING (customer_id) "
        "JOIN w_dim_ship_address a USING (address_id))",
        "now_customer AS (SELECT customer_code, customer_name FROM w_dim_customer UNION ALL SELECT * FROM first_customer "
        "WHERE customer_code NOT IN (SELECT customer_code FROM w_dim_customer))",
        "now_product AS (SELECT product_code, product_name FROM w_dim_product UNION ALL SELECT * FROM first_product "
        "WHERE product_code NOT IN (SELECT product_code FROM w_dim_product))",
        "now_place AS (SELECT region, country, state, city, market, postal_code FROM w_dim_ship_address "
        "UNION SELECT * FROM first_place)",
        f"brought AS (SELECT s.order_code, s.product_code, {number.format('order_date')}, {number.format('ship_date')}, "
        "s.customer_code, s.region, s.city, s.order_priority, s.ship_mode, s.quantity, s.discount, s.sales, s.profit, "
        "s.shipping_cost, s.returned_flag FROM w_fact_staging s WHERE s.accepted AND s.order_date IS NOT NULL "
        "AND coalesce(length(s.order_priority) <= 10, true) AND s.customer_code IN (SELECT customer_code FROM now_customer) "
        "AND s.product_code IN (SELECT product_code FROM now_product) AND EXISTS (SELECT 1 FROM now_place a "
        f"WHERE {place} AND a.postal_code IS NOT DISTINCT FROM s.postal_code))",
        f"now_fact AS (SELECT order_code, product_code, {values} FROM brought UNION ALL "
        f"SELECT order_code, product_code, {values} FROM first_fact f WHERE NOT EXISTS (SELECT 1 FROM brought b "
        "WHERE b.order_code = f.order_code AND b.product_code = f.product_code))",
    ])


FACTS_AFTER_NEXT_DELIVERY = (
    f"WITH {_after_deliveries()} SELECT n.order_code, n.product_code, CASE WHEN EXISTS (SELECT 1 FROM first_fact f "
    "WHERE f.order_code = n.order_code AND f.product_code = n.product_code) THEN 1 ELSE 2 END AS inserted_by, "
    "n.order_date_id, n.ship_date_id, n.customer_code, c.customer_name, p.product_name, n.region, n.city, n.order_priority, "
    "n.ship_mode, n.quantity, n.discount, n.sales, n.profit, n.shipping_cost, n.returned_flag FROM now_fact n "
    "JOIN now_customer c ON c.customer_code = n.customer_code JOIN now_product p ON p.product_code = n.product_code")
