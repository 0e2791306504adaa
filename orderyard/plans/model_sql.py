"""Reference SQL (DuckDB dialect) stating what the feed typing, the normalized
tables and the reports return, over the raw tables registered as views under
their own names. Tests compare each Spark job with the matching statement.

Ids are plain ``row_number()`` over the natural key here; ratios are exact
integer arithmetic on cents, rounded half away from zero.
"""

from orderyard.schemas import ORDER_FEED_FIELDS, feed_width

_NUMBER = r"' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *'"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


def _text(x: str) -> str:
    return f"CASE WHEN {_blank(x)} THEN NULL ELSE {x} END"


def _mdy(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END")


def _money(x: str) -> str:
    bare = f"replace(replace({x}, '$', ''), ',', '')"
    return (f"CASE WHEN {_blank(x)} THEN CAST(0 AS DECIMAL(12,2)) "
            f"WHEN regexp_full_match({bare}, {_NUMBER}) "
            f"THEN TRY_CAST(trim({bare}, ' ') AS DECIMAL(12,2)) END")


def _quantity(x: str) -> str:
    return (f"CASE WHEN {_blank(x)} THEN 0 WHEN regexp_full_match({x}, ' *[0-9]+ *') "
            f"THEN TRY_CAST(trim({x}, ' ') AS INTEGER) END")


def _discount(x: str) -> str:
    return (f"CASE WHEN {_blank(x)} THEN CAST(0 AS DECIMAL(5,2)) WHEN regexp_full_match({x}, {_NUMBER}) "
            f"THEN CAST(TRY_CAST(trim({x}, ' ') AS DECIMAL(5,4)) AS DECIMAL(5,2)) END")


def _typed_feed() -> str:
    text = ["order_id", "ship_mode", "customer_id", "customer_name", "segment", "postal_code",
            "city", "state", "country", "region", "market", "product_id", "category",
            "sub_category", "product_name", "order_priority"]
    renames = {"order_id": "order_code", "customer_id": "customer_code", "product_id": "product_code"}
    bad = [_blank(c) for c in ("order_id", "customer_id", "product_id", "order_date", "ship_date")]
    bad += [f"(_{c} IS NULL)" for c in ("order_date", "ship_date", "sales", "profit",
                                         "shipping_cost", "quantity", "discount")]
    bad += [f"(NOT {_blank(c)} AND length({c}) > {feed_width(c)})" for c in ORDER_FEED_FIELDS[1:]]
    parsed = ", ".join([f"{_mdy('order_date')} AS _order_date", f"{_mdy('ship_date')} AS _ship_date",
                        f"{_money('sales')} AS _sales", f"{_money('profit')} AS _profit",
                        f"{_money('shipping_cost')} AS _shipping_cost",
                        f"{_quantity('quantity')} AS _quantity", f"{_discount('discount')} AS _discount"])
    ok = "NOT (" + " OR ".join(bad) + ")"
    labels = [(_blank(c), f"blank {renames.get(c, c)}") for c in ("order_id", "customer_id", "product_id")]
    for d in ("order_date", "ship_date"):
        labels += [(_blank(d), f"blank {d}"), (f"(NOT {_blank(d)} AND _{d} IS NULL)", f"bad {d}")]
    labels += [(f"(_{m} IS NULL)", f"bad {m}") for m in ("sales", "profit", "shipping_cost", "quantity", "discount")]
    labels += [(f"(NOT {_blank(c)} AND length({c}) > {feed_width(c)})", f"too wide {renames.get(c, c)}")
               for c in ORDER_FEED_FIELDS[1:]]
    reason = "concat_ws('; ', " + ", ".join(f"CASE WHEN {cond} THEN '{label}' END" for cond, label in labels) + ")"
    cols = ", ".join([f"CASE WHEN _ok THEN {_text(c)} END AS {renames.get(c, c)}" for c in text]
                     + [f"CASE WHEN _ok THEN _{c} END AS {c}" for c in
                        ("order_date", "ship_date", "sales", "quantity", "discount", "profit",
                         "shipping_cost")])
    return (f"parsed AS (SELECT *, {parsed} FROM order_feed), "
            f"checked AS (SELECT *, {ok} AS _ok FROM parsed), "
            f"typed AS (SELECT row_id, _ok AS accepted, "
            f"CASE WHEN NOT _ok THEN {reason} END AS reject_reason, {cols} FROM checked), "
            f"acc AS (SELECT * FROM typed WHERE accepted)")


_GEO = ["city", "state", "country", "region", "market", "postal_code"]
_GEO_ORDER = ", ".join(f"{p} NULLS FIRST" for p in _GEO)
_GEO_MATCH = " AND ".join(f"a.{p} IS NOT DISTINCT FROM g.{p}" for p in _GEO)
_AS_OF = "TIMESTAMP '2024-01-01 00:00:00'"

MODEL_CTES = ", ".join([
    _typed_feed(),
    f"segment AS (SELECT CAST(row_number() OVER (ORDER BY segment) AS BIGINT) AS segment_id, "
    f"segment AS segment_name, {_AS_OF} AS tbl_last_dt "
    f"FROM (SELECT DISTINCT segment FROM acc WHERE segment IS NOT NULL))",
    f"ship_mode AS (SELECT CAST(row_number() OVER (ORDER BY ship_mode) AS BIGINT) AS ship_mode_id, "
    f"ship_mode AS ship_mode_name, {_AS_OF} AS tbl_last_dt "
    f"FROM (SELECT DISTINCT ship_mode FROM acc WHERE ship_mode IS NOT NULL))",
    f"category AS (SELECT CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS category_id, "
    f"category AS category_name, {_AS_OF} AS tbl_last_dt "
    f"FROM (SELECT DISTINCT category FROM acc WHERE category IS NOT NULL))",
    f"geo AS (SELECT CAST(row_number() OVER (ORDER BY {_GEO_ORDER}) AS BIGINT) AS geo_id, "
    f"{', '.join(_GEO)}, {_AS_OF} AS tbl_last_dt FROM (SELECT DISTINCT {', '.join(_GEO)} FROM acc))",
    f"sub_rows AS (SELECT * FROM acc WHERE category IS NOT NULL AND sub_category IS NOT NULL)",
    f"sub_first AS (SELECT DISTINCT r.sub_category, r.category FROM sub_rows r "
    f"JOIN (SELECT sub_category, min(row_id) AS row_id FROM sub_rows GROUP BY sub_category) m "
    f"ON m.sub_category = r.sub_category AND m.row_id = r.row_id)",
    f"subcategory AS (SELECT CAST(row_number() OVER (ORDER BY s.sub_category) AS BIGINT) AS subcategory_id, "
    f"s.sub_category AS subcategory_name, c.category_id, {_AS_OF} AS tbl_last_dt "
    f"FROM sub_first s JOIN category c ON c.category_name = s.category)",
    f"product_rows AS (SELECT * FROM acc WHERE sub_category IN (SELECT subcategory_name FROM subcategory) "
    f"AND length(product_code) <= 30)",
    f"product_last AS (SELECT DISTINCT r.product_code, r.product_name, r.sub_category FROM product_rows r "
    f"JOIN (SELECT product_code, max(row_id) AS row_id FROM product_rows GROUP BY product_code) m "
    f"ON m.product_code = r.product_code AND m.row_id = r.row_id)",
    f"product AS (SELECT CAST(row_number() OVER (ORDER BY p.product_code) AS BIGINT) AS product_id, "
    f"p.product_code, p.product_name, s.subcategory_id, {_AS_OF} AS tbl_last_dt "
    f"FROM product_last p JOIN subcategory s ON s.subcategory_name = p.sub_category)",
    f"customer_rows AS (SELECT * FROM acc WHERE segment IS NOT NULL)",
    f"customer_last AS (SELECT DISTINCT r.customer_code, r.customer_name, r.segment FROM customer_rows r "
    f"JOIN (SELECT customer_code, max(row_id) AS row_id FROM customer_rows GROUP BY customer_code) m "
    f"ON m.customer_code = r.customer_code AND m.row_id = r.row_id)",
    f"customer AS (SELECT CAST(row_number() OVER (ORDER BY c.customer_code) AS BIGINT) AS customer_id, "
    f"c.customer_code, c.customer_name, s.segment_id, {_AS_OF} AS tbl_last_dt "
    f"FROM customer_last c JOIN segment s ON s.segment_name = c.segment)",
    f"order_rows AS (SELECT a.* FROM acc a WHERE a.customer_code IN (SELECT customer_code FROM customer) "
    f"AND a.ship_mode IS NOT NULL)",
    f"order_last AS (SELECT order_code, max(row_id) AS row_id FROM order_rows GROUP BY order_code)",
    f"order_pick AS (SELECT DISTINCT r.order_code, r.order_date, r.ship_date, r.order_priority, "
    f"r.customer_code, r.ship_mode, {', '.join('r.' + p for p in _GEO)} "
    f"FROM order_rows r JOIN order_last l ON l.order_code = r.order_code AND l.row_id = r.row_id)",
    f"orders AS (SELECT CAST(row_number() OVER (ORDER BY a.order_code) AS BIGINT) AS order_id, a.order_code, "
    f"a.order_date, a.ship_date, a.order_priority, c.customer_id, m.ship_mode_id, g.geo_id, "
    f"{_AS_OF} AS tbl_last_dt FROM order_pick a JOIN customer c ON c.customer_code = a.customer_code "
    f"JOIN ship_mode m ON m.ship_mode_name = a.ship_mode JOIN geo g ON {_GEO_MATCH})",
    f"line_rows AS (SELECT * FROM acc WHERE order_code IN (SELECT order_code FROM orders) "
    f"AND product_code IN (SELECT product_code FROM product))",
    f"line_last AS (SELECT order_code, product_code, max(row_id) AS row_id FROM line_rows "
    f"GROUP BY order_code, product_code)",
    f"line_pick AS (SELECT DISTINCT r.order_code, r.product_code, r.quantity, r.discount, r.sales, r.profit, "
    f"r.shipping_cost FROM line_rows r JOIN line_last l ON l.order_code = r.order_code "
    f"AND l.product_code = r.product_code AND l.row_id = r.row_id)",
    f"order_product AS (SELECT o.order_id, p.product_id, l.order_code, l.product_code, l.quantity, "
    f"l.discount, l.sales, l.profit, l.shipping_cost, {_AS_OF} AS tbl_last_dt FROM line_pick l "
    f"JOIN orders o ON o.order_code = l.order_code JOIN product p ON p.product_code = l.product_code)",
    f"returned_codes AS (SELECT DISTINCT order_id AS order_code FROM return_feed "
    f"WHERE upper(trim(returned, ' ')) IN ('Y', 'YES', 'TRUE', 'T', 'RETURNED'))",
    f"returns AS (SELECT o.order_id, o.order_code, CASE WHEN r.order_code IS NULL THEN 'N' ELSE 'Y' END "
    f"AS returned_flag, {_AS_OF} AS tbl_last_dt FROM orders o LEFT JOIN returned_codes r "
    f"ON r.order_code = o.order_code)",
    "lines AS (SELECT l.order_id, l.product_id, l.quantity, l.sales, l.profit, o.order_date, "
    "o.customer_id, o.geo_id FROM order_product l JOIN orders o ON o.order_id = l.order_id)",
])


def with_model(select: str) -> str:
    return f"WITH {MODEL_CTES} {select}"


def money(x: str) -> str:
    return f"'$' || format('{{:,.2f}}', CAST({x} AS DOUBLE))"


def _half_up(num: str, den: str) -> str:
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = f"((abs({n}) * 2 + abs({d})) // (abs({d}) * 2))"
    return f"(CASE WHEN {d} = 0 THEN NULL WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"


def percent(num: str, den: str) -> str:
    h = _half_up(f"round({num} * 100) * 10000", f"round({den} * 100)")
    return f"format('{{:,.2f}}', CAST({h} AS DOUBLE) / 100) || '%'"


def average_money(total: str, count: str) -> str:
    c = _half_up(f"round({total} * 100)", count)
    return f"'$' || format('{{:,.2f}}', CAST({c} AS DOUBLE) / 100)"


TYPED_ORDER_FEED = with_model(
    "SELECT row_id, accepted, reject_reason, order_code, order_date, ship_date, ship_mode, customer_code, "
    "customer_name, segment, postal_code, city, state, country, region, market, product_code, category, "
    "sub_category, product_name, sales, quantity, discount, profit, shipping_cost, order_priority FROM typed")

SEGMENTS = with_model("SELECT * FROM segment")
SHIP_MODES = with_model("SELECT * FROM ship_mode")
CATEGORIES = with_model("SELECT * FROM category")
GEOS = with_model(f"SELECT geo_id, {', '.join(_GEO)}, tbl_last_dt FROM geo")
SUBCATEGORIES = with_model("SELECT * FROM subcategory")
PRODUCTS = with_model("SELECT * FROM product")
CUSTOMERS = with_model("SELECT * FROM customer")
ORDERS = with_model("SELECT * FROM orders")
ORDER_LINES = with_model("SELECT * FROM order_product")
RETURN_FLAGS = with_model("SELECT * FROM returns")

NORMALIZED_TABLE_COUNTS = with_model(
    "SELECT 'segment' AS table_name, count(*) AS row_count FROM segment UNION ALL "
    "SELECT 'geo', count(*) FROM geo UNION ALL SELECT 'ship_mode', count(*) FROM ship_mode UNION ALL "
    "SELECT 'category', count(*) FROM category UNION ALL SELECT 'subcategory', count(*) FROM subcategory "
    "UNION ALL SELECT 'product', count(*) FROM product UNION ALL SELECT 'customer', count(*) FROM customer "
    "UNION ALL SELECT 'order', count(*) FROM orders UNION ALL "
    "SELECT 'order_product', count(*) FROM order_product UNION ALL SELECT 'return', count(*) FROM returns "
    "UNION ALL SELECT 'rejects', count(*) FROM typed WHERE NOT accepted UNION ALL "
    "SELECT 'dropped', count(*) FROM acc a WHERE NOT EXISTS (SELECT 1 FROM order_product l "
    "WHERE l.order_code = a.order_code AND l.product_code = a.product_code)")

SALES_OVERVIEW = with_model(
    f"SELECT count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, "
    f"{money('sum(sales)')} AS total_sales, {money('sum(profit)')} AS total_profit, "
    f"{percent('sum(profit)', 'sum(sales)')} AS profit_margin, "
    f"{average_money('sum(sales)', 'count(*)')} AS avg_order_value FROM lines")

_PRODUCT_NAMES = ("product p JOIN subcategory s ON s.subcategory_id = p.subcategory_id "
                  "JOIN category c ON c.category_id = s.category_id")

TOP_PRODUCTS = with_model(
    f"SELECT p.product_code, p.product_name, s.subcategory_name, c.category_name, "
    f"CAST(count(*) AS BIGINT) AS times_ordered, CAST(sum(l.quantity) AS BIGINT) AS units_sold, "
    f"{money('sum(l.sales)')} AS total_sales, {money('sum(l.profit)')} AS total_profit, "
    f"{percent('sum(l.profit)', 'sum(l.sales)')} AS profit_margin "
    f"FROM order_product l JOIN {_PRODUCT_NAMES} ON p.product_id = l.product_id "
    f"GROUP BY p.product_code, p.product_name, s.subcategory_name, c.category_name "
    f"ORDER BY sum(l.sales) DESC, p.product_code LIMIT 10")

CATEGORY_PERFORMANCE = with_model(
    f"SELECT c.category_name, count(DISTINCT l.order_id) AS order_count, "
    f"CAST(sum(l.quantity) AS BIGINT) AS units_sold, {money('sum(l.sales)')} AS total_sales, "
    f"{money('sum(l.profit)')} AS total_profit, {percent('sum(l.profit)', 'sum(l.sales)')} AS profit_margin, "
    f"{percent('sum(l.sales)', '(SELECT sum(sales) FROM order_product)')} AS sales_percentage "
    f"FROM order_product l JOIN {_PRODUCT_NAMES} ON p.product_id = l.product_id "
    f"GROUP BY c.category_name ORDER BY sum(l.sales) DESC, c.category_name")

TOP_CUSTOMERS = with_model(
    f"SELECT cu.customer_code, cu.customer_name, sg.segment_name, count(DISTINCT l.order_id) AS order_count, "
    f"CAST(sum(l.quantity) AS BIGINT) AS items_purchased, {money('sum(l.sales)')} AS total_spent, "
    f"{money('sum(l.profit)')} AS profit_generated, "
    f"{average_money('sum(l.sales)', 'count(*)')} AS avg_order_value "
    f"FROM lines l JOIN customer cu ON cu.customer_id = l.customer_id "
    f"LEFT JOIN segment sg ON sg.segment_id = cu.segment_id "
    f"GROUP BY cu.customer_code, cu.customer_name, sg.segment_name "
    f"ORDER BY sum(l.sales) DESC, cu.customer_code LIMIT 10")

SEGMENT_ANALYSIS = with_model(
    f"SELECT sg.segment_name, count(DISTINCT l.customer_id) AS customer_count, "
    f"count(DISTINCT l.order_id) AS total_orders, {money('sum(l.sales)')} AS total_sales, "
    f"{average_money('sum(l.sales)', 'count(*)')} AS avg_order_value, "
    f"{percent('sum(l.sales)', '(SELECT sum(sales) FROM order_product)')} AS sales_percentage "
    f"FROM lines l JOIN customer cu ON cu.customer_id = l.customer_id "
    f"JOIN segment sg ON sg.segment_id = cu.segment_id "
    f"GROUP BY sg.segment_name ORDER BY sum(l.sales) DESC, sg.segment_name")

REGION_SALES = with_model(
    f"SELECT g.region, g.market, count(DISTINCT l.order_id) AS order_count, "
    f"{money('sum(l.sales)')} AS total_sales, {money('sum(l.profit)')} AS total_profit, "
    f"{percent('sum(l.profit)', 'sum(l.sales)')} AS profit_margin "
    f"FROM lines l JOIN geo g ON g.geo_id = l.geo_id GROUP BY g.region, g.market "
    f"ORDER BY sum(l.sales) DESC, g.region NULLS FIRST, g.market NULLS FIRST")

TOP_CITIES = with_model(
    f"SELECT g.geo_id, g.city, g.state, g.country, count(DISTINCT l.order_id) AS order_count, "
    f"{money('sum(l.sales)')} AS total_sales, {money('sum(l.profit)')} AS total_profit "
    f"FROM lines l JOIN geo g ON g.geo_id = l.geo_id GROUP BY g.geo_id, g.city, g.state, g.country "
    f"ORDER BY sum(l.sales) DESC, g.geo_id LIMIT 10")

YEARLY_SALES = with_model(
    f"SELECT CAST(year(order_date) AS INTEGER) AS year, count(DISTINCT order_id) AS order_count, "
    f"{money('sum(sales)')} AS total_sales, {money('sum(profit)')} AS total_profit, "
    f"{percent('sum(profit)', 'sum(sales)')} AS profit_margin FROM lines "
    f"GROUP BY year(order_date) ORDER BY 1")

RETURN_COUNTS = with_model(
    "SELECT returned_flag, count(*) AS returns_count FROM returns GROUP BY returned_flag ORDER BY 1")

HIGH_PRIORITY_ORDERS = with_model(
    "SELECT * FROM orders WHERE order_priority = 'High' ORDER BY customer_id DESC, order_id")

MONTHLY_SALES_BY_MARKET = with_model(
    "SELECT g.market, CAST(date_trunc('month', l.order_date) AS DATE) AS month, "
    "count(DISTINCT l.order_id) AS order_count, CAST(sum(l.sales) AS DECIMAL(22,2)) AS sales, "
    "CAST(sum(l.profit) AS DECIMAL(22,2)) AS profit FROM lines l JOIN geo g ON g.geo_id = l.geo_id "
    "GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2")

RETURNED_SALES_BY_CATEGORY = with_model(
    "SELECT c.category_name, count(*) FILTER (WHERE r.returned_flag = 'Y') AS returned_lines, "
    "CAST(coalesce(sum(l.sales) FILTER (WHERE r.returned_flag = 'Y'), 0) AS DECIMAL(22,2)) AS returned_sales, "
    "CAST(sum(l.sales) AS DECIMAL(22,2)) AS total_sales, "
    "CASE WHEN sum(l.sales) = 0 THEN NULL ELSE CAST(coalesce(sum(l.sales) FILTER (WHERE r.returned_flag = 'Y'), 0) "
    "* 100 / sum(l.sales) AS DOUBLE) END AS returned_share "
    f"FROM order_product l JOIN {_PRODUCT_NAMES} ON p.product_id = l.product_id "
    "LEFT JOIN returns r ON r.order_id = l.order_id GROUP BY c.category_name ORDER BY 1")

ENTITY_RECORD_COUNTS = with_model(
    "SELECT 'Customers' AS table_name, count(*) AS record_count FROM customer UNION ALL "
    "SELECT 'Products', count(*) FROM product UNION ALL SELECT 'Orders', count(*) FROM orders UNION ALL "
    "SELECT 'Order Items', count(*) FROM order_product UNION ALL SELECT 'Categories', count(*) FROM category "
    "UNION ALL SELECT 'Subcategories', count(*) FROM subcategory UNION ALL "
    "SELECT 'Segments', count(*) FROM segment UNION ALL SELECT 'Geo Locations', count(*) FROM geo "
    "UNION ALL SELECT 'Ship Modes', count(*) FROM ship_mode")

_DELETES = ("dk AS (SELECT order_id AS order_code, product_id AS product_code, "
            "min(CAST(requested_at AS TIMESTAMP)) AS requested_at FROM line_deletes GROUP BY 1, 2)")

LINES_AFTER_DELETES = with_model(
    "SELECT * FROM order_product l WHERE NOT EXISTS (SELECT 1 FROM line_deletes d "
    "WHERE d.order_id = l.order_code AND d.product_id = l.product_code)")

DELETED_LINE_HISTORY = f"WITH {MODEL_CTES}, {_DELETES} " + (
    "SELECT l.order_id, l.product_id, l.order_code, l.product_code, l.quantity, l.discount, l.sales, "
    "l.profit, l.shipping_cost, d.requested_at AS tbl_last_dt FROM order_product l "
    "JOIN dk d ON d.order_code = l.order_code AND d.product_code = l.product_code")

_SLICE = ("slice AS (SELECT o.order_id, o.order_code, o.order_priority, g.region FROM orders o "
          "JOIN geo g ON g.geo_id = o.geo_id WHERE o.order_priority = 'High' AND g.region = 'Oceania')")

SHIPPING_COST_ADJUSTMENT = f"WITH {MODEL_CTES}, {_SLICE} " + (
    "SELECT l.order_code, l.product_code, s.order_id IS NOT NULL AS in_slice, "
    "l.shipping_cost AS shipping_cost_before, CASE WHEN s.order_id IS NOT NULL "
    "THEN CAST(round(l.shipping_cost * 1.10, 2) AS DECIMAL(12,2)) ELSE l.shipping_cost END AS shipping_cost, "
    "CASE WHEN s.order_id IS NOT NULL THEN TIMESTAMP '2024-01-02 00:00:00' ELSE l.tbl_last_dt END "
    "AS tbl_last_dt FROM order_product l LEFT JOIN slice s ON s.order_id = l.order_id")

AFFECTED_LINE_COUNT = f"WITH {MODEL_CTES}, {_SLICE} " + (
    "SELECT count(*) AS rows_before FROM order_product l JOIN slice s ON s.order_id = l.order_id")

ADJUSTMENT_PREVIEW = f"WITH {MODEL_CTES}, {_SLICE} " + (
    "SELECT s.order_id, s.order_code, s.order_priority, s.region, l.product_id, "
    "l.shipping_cost AS shipping_cost_before, "
    "CAST(round(l.shipping_cost * 1.10, 2) AS DECIMAL(12,2)) AS shipping_cost_after "
    "FROM order_product l JOIN slice s ON s.order_id = l.order_id ORDER BY 1, 5 LIMIT 20")

CUSTOMER_EXTRACT_BODY = (
    "SELECT c.customer_id, c.customer_code, c.customer_name, s.segment_name, c.tbl_last_dt "
    "FROM customer c JOIN segment s ON s.segment_id = c.segment_id")
CUSTOMER_EXTRACT = with_model(CUSTOMER_EXTRACT_BODY)

PRODUCT_EXTRACT_BODY = (
    f"SELECT p.product_id, p.product_code, replace(p.product_name, '\"', '') AS product_name, "
    f"s.subcategory_name, c.category_name, p.tbl_last_dt FROM {_PRODUCT_NAMES}")
PRODUCT_EXTRACT = with_model(PRODUCT_EXTRACT_BODY)

ADDRESS_EXTRACT_BODY = (
    "SELECT geo_id AS address_id, region, country, state, city, postal_code, market, tbl_last_dt FROM geo")
ADDRESS_EXTRACT = with_model(ADDRESS_EXTRACT_BODY)

_EXTRACT_SELECT = (
    "SELECT o.order_code, strftime(o.order_date, '%Y-%m-%d') AS order_date, "
    "strftime(o.ship_date, '%Y-%m-%d') AS ship_date, cu.customer_code, p.product_code, g.region, g.country, "
    "g.state, g.city, g.postal_code, g.market, o.order_priority, m.ship_mode_name AS ship_mode, l.quantity, "
    "l.discount, l.sales, l.profit, {cost} AS shipping_cost, coalesce(r.returned_flag, 'N') AS returned_flag, "
    "{stamp} AS src_tbl_last_dt FROM order_product l JOIN orders o ON o.order_id = l.order_id "
    "JOIN customer cu ON cu.customer_id = o.customer_id JOIN product p ON p.product_id = l.product_id "
    "JOIN geo g ON g.geo_id = o.geo_id JOIN ship_mode m ON m.ship_mode_id = o.ship_mode_id "
    "LEFT JOIN returns r ON r.order_id = o.order_id")

ORDER_LINE_EXTRACT_BODY = _EXTRACT_SELECT.format(
    cost="l.shipping_cost", stamp="TIMESTAMP '2024-01-01 00:00:00'")
ORDER_LINE_EXTRACT = with_model(ORDER_LINE_EXTRACT_BODY)

INCREMENT_EXTRACT = with_model(_EXTRACT_SELECT.format(
    cost="CAST(round(l.shipping_cost * 1.10, 2) AS DECIMAL(12,2))",
    stamp="TIMESTAMP '2024-01-02 00:00:00'") + " WHERE g.region = 'Oceania' AND o.order_priority = 'High'")

_TEXT_COLUMNS = ("order_code, order_date, ship_date, customer_code, product_code, region, country, state, "
                 "city, postal_code, market, order_priority, ship_mode, CAST(quantity AS VARCHAR) AS quantity, "
                 "CAST(discount AS VARCHAR) AS discount, CAST(sales AS VARCHAR) AS sales, "
                 "CAST(profit AS VARCHAR) AS profit, CAST(shipping_cost AS VARCHAR) AS shipping_cost, "
                 "returned_flag, strftime(src_tbl_last_dt, '%Y-%m-%d %H:%M:%S') AS src_tbl_last_dt")

ORDER_LINE_EXTRACT_TEXT = f"SELECT {_TEXT_COLUMNS} FROM ({ORDER_LINE_EXTRACT})"
INCREMENT_EXTRACT_TEXT = f"SELECT {_TEXT_COLUMNS} FROM ({INCREMENT_EXTRACT})"

_FEED_TEXT = ["order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
              "postal_code", "city", "state", "country", "region", "market", "product_id", "category",
              "sub_category", "product_name", "sales", "quantity", "discount", "profit", "shipping_cost",
              "order_priority"]

FEED_COLUMN_AUDIT = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'width' AS rule, count(*) FILTER (WHERE length({c}) > {feed_width(c)}) "
     f"AS violations FROM order_feed" for c in _FEED_TEXT]
    + [f"SELECT '{c}', 'not_null', count(*) FILTER (WHERE {_blank(c)}) FROM order_feed"
       for c in ("order_id", "customer_id", "product_id")])

REPEATED_LINE_KEYS = (
    f"SELECT order_id, product_id, count(*) AS copies, count(DISTINCT row_id) AS distinct_row_ids "
    f"FROM order_feed WHERE NOT {_blank('order_id')} AND NOT {_blank('product_id')} "
    f"GROUP BY order_id, product_id HAVING count(*) > 1")

LINE_MEASURES = with_model(
    "SELECT order_code, product_code, quantity, discount, sales, profit, shipping_cost FROM order_product")

DAILY_SALES = with_model(
    "SELECT o.order_date, count(*) AS line_count, CAST(sum(l.sales) AS DECIMAL(22,2)) AS sales, "
    "CAST(sum(l.profit) AS DECIMAL(22,2)) AS profit FROM order_product l JOIN orders o ON o.order_id = l.order_id "
    "GROUP BY o.order_date")

ORDER_RETURN_FLAGS = with_model("SELECT order_code, returned_flag FROM returns")
