"""Reference SQL (DuckDB dialect) for customer behaviour, odd values and missing dimension rows, over the raw tables."""

from orderyard.plans.model_sql import MODEL_CTES, _blank, _discount, _mdy, _money, _quantity, with_model
from orderyard.plans.star_sql import STAR_CTES, _text, with_star
from orderyard.schemas import ORDER_FEED_FIELDS, feed_width

_ORDERS = ("placed AS (SELECT o.order_id, o.order_date, c.customer_code, sum(l.sales) AS sales FROM order_product l "
           "JOIN orders o ON o.order_id = l.order_id JOIN customer c ON c.customer_id = o.customer_id GROUP BY ALL)")

CUSTOMER_RETENTION = (
    f"WITH {MODEL_CTES}, {_ORDERS}, first_month AS (SELECT customer_code, date_trunc('month', min(order_date)) AS cohort "
    "FROM placed GROUP BY 1), sizes AS (SELECT cohort, count(*) AS n FROM first_month GROUP BY 1) "
    "SELECT CAST(f.cohort AS DATE) AS cohort_month, CAST(date_diff('month', f.cohort, p.order_date) AS INTEGER) AS months_since, "
    "any_value(s.n) AS cohort_size, count(DISTINCT p.customer_code) AS customer_count, "
    "100.0 * count(DISTINCT p.customer_code) / any_value(s.n) AS retained_share, CAST(sum(p.sales) AS DECIMAL(22,2)) AS sales "
    "FROM placed p JOIN first_month f USING (customer_code) JOIN sizes s USING (cohort) GROUP BY 1, 2")

SUBCATEGORIES_BOUGHT_TOGETHER = with_model(
    "SELECT a.name AS subcategory_a, b.name AS subcategory_b, count(*) AS order_count, any_value(na.n) AS orders_a, "
    "any_value(nb.n) AS orders_b, CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_product) "
    "/ (CAST(any_value(na.n) AS DOUBLE) * any_value(nb.n)) AS lift "
    "FROM {s} a JOIN {s} b ON a.order_id = b.order_id AND a.name < b.name JOIN {n} na ON na.name = a.name "
    "JOIN {n} nb ON nb.name = b.name GROUP BY 1, 2".replace("{n}", "(SELECT name, count(*) AS n FROM {s} GROUP BY 1)").replace(
        "{s}", "(SELECT DISTINCT l.order_id, s.subcategory_name AS name FROM order_product l "
               "JOIN product p ON p.product_id = l.product_id JOIN subcategory s ON s.subcategory_id = p.subcategory_id)"))

_SCORE = ("CAST(1 + 5 * (rank() OVER (ORDER BY {0}) - 1) // count(*) OVER () AS INTEGER) AS {1}")
CUSTOMER_SCORES = (
    f"WITH {MODEL_CTES}, {_ORDERS}, per AS (SELECT customer_code, max(order_date) AS last_date, count(*) AS order_count, "
    "CAST(sum(sales) AS DECIMAL(22,2)) AS sales FROM placed GROUP BY 1) "
    "SELECT customer_code, CAST((SELECT max(last_date) FROM per) - last_date AS INTEGER) AS recency_days, order_count, sales, "
    + ", ".join(_SCORE.format(*c) for c in (("last_date", "recency_score"), ("order_count", "frequency_score"), ("sales", "sales_score")))
    + " FROM per")

SHIPPING_TIMES = with_model(
    "SELECT m.ship_mode_name AS ship_mode, o.order_priority, count(*) AS order_count, count(*) FILTER (d < 0) AS misdated_count, "
    "avg(d) FILTER (d >= 0) AS average_days, CAST(quantile_disc(d, 0.9) FILTER (d >= 0) AS INTEGER) AS days_for_90_percent "
    "FROM (SELECT *, ship_date - order_date AS d FROM orders) o JOIN ship_mode m ON m.ship_mode_id = o.ship_mode_id GROUP BY 1, 2")


def _reject_counts() -> str:
    parsed = {"order_date": _mdy, "ship_date": _mdy, "sales": _money, "profit": _money, "shipping_cost": _money,
              "quantity": _quantity, "discount": _discount}
    parts = []
    for c in ORDER_FEED_FIELDS[1:]:
        required = c in ("order_id", "customer_id", "product_id", "order_date", "ship_date")
        invalid = f"{parsed[c](c)} IS NULL" if c in parsed else "false"
        reason = (f"CASE WHEN {_blank(c)} THEN {repr('blank') if required else 'NULL'} WHEN length({c}) > {feed_width(c)} "
                  f"THEN 'too_wide' WHEN {invalid} THEN 'invalid' END")
        parts.append(f"SELECT '{c}' AS column_name, {reason} AS reason FROM order_feed")
    return ("SELECT column_name, reason, count(*) AS row_count FROM (" + " UNION ALL ".join(parts)
            + ") WHERE reason IS NOT NULL GROUP BY 1, 2")


REJECTS_PER_RULE = _reject_counts()

_PLACE = ["city", "state", "country", "region", "market", "postal_code"]
_KEPT = {
    "customer": (["customer_code"], ["customer_name", "segment"],
                 "SELECT *, segment_name AS segment FROM customer JOIN segment USING (segment_id)"),
    "product": (["product_code"], ["product_name", "sub_category"],
                "SELECT *, subcategory_name AS sub_category FROM product JOIN subcategory USING (subcategory_id)"),
    "subcategory": (["sub_category"], ["category"],
                    "SELECT subcategory_name AS sub_category, category_name AS category FROM subcategory JOIN category USING (category_id)"),
    "order": (["order_code"], ["order_date", "ship_date", "order_priority", "customer_code", "ship_mode", *_PLACE],
              "SELECT o.*, customer_code, ship_mode_name AS ship_mode, " + ", ".join(_PLACE) + " FROM orders o "
              "JOIN customer USING (customer_id) JOIN ship_mode USING (ship_mode_id) JOIN geo USING (geo_id)"),
    "order_product": (["order_code", "product_code"], ["quantity", "discount", "sales", "profit", "shipping_cost"],
                      "SELECT * FROM order_product"),
}
OVERRULED_VALUES = f"WITH {MODEL_CTES}, once AS (SELECT DISTINCT * FROM acc) " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(DISTINCT ({', '.join('r.' + k for k in key)})) AS overruled_keys, "
    f"count(*) AS overruled_rows FROM once r JOIN ({kept}) k ON {' AND '.join(f'k.{x} = r.{x}' for x in key)} "
    f"WHERE r.{c} IS NOT NULL AND r.{c} IS DISTINCT FROM k.{c}"
    for table, (key, columns, kept) in _KEPT.items() for c in columns)

# Exact: cents times 10,000 over quantity times hundredths paid, rounded half away from zero.
_UNITS = "CAST(sales * 100 AS HUGEINT) * 10000", "CAST(quantity AS HUGEINT) * CAST(100 - discount * 100 AS HUGEINT)"
PRICE_OUTLIERS = (
    f"WITH {MODEL_CTES}, priced AS (SELECT order_code, product_code, sales, CAST(sign(sales) * "
    f"((abs({_UNITS[0]}) * 2 + {_UNITS[1]}) // ({_UNITS[1]} * 2)) AS DECIMAL(20,0)) AS p FROM order_product "
    "WHERE quantity > 0 AND discount < 1), usual AS (SELECT product_code, quantile_disc(p, 0.5) AS u FROM priced GROUP BY 1) "
    "SELECT order_code, product_code, sales, CAST(p * 0.0001 AS DECIMAL(16,4)) AS unit_price, CAST(u * 0.0001 AS DECIMAL(16,4)) AS usual_price "
    "FROM priced JOIN usual USING (product_code) WHERE u > 0 AND (2 * p > 3 * u OR 3 * p < 2 * u)")

STAR_SALES_BY_MARKET_QUARTER = with_star(
    "SELECT a.market, CAST(f.order_date_id // 10000 AS VARCHAR) AS year, 'Q' || ((f.order_date_id // 100 % 100 + 2) // 3) AS quarter, "
    "count(*) AS line_count, CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.sales) AS DECIMAL(22,2)) AS sales, "
    "CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit, CAST(sum(f.shipping_cost) AS DECIMAL(22,2)) AS shipping_cost "
    "FROM refreshed f JOIN dim_ship_address a ON a.address_id = f.address_id GROUP BY 1, 2, 3")


def _missing_keys() -> str:
    place = ["region", "country", "state", "city", "postal_code", "market"]
    parts = []
    for dimension, key in (("customer", ["customer_code"]), ("product", ["product_code"]), ("address", place)):
        shown = ("NULL AS code, " + ", ".join(place)) if dimension == "address" else (
            f"{key[0]} AS code, " + ", ".join(f"NULL AS {c}" for c in place))
        same = " AND ".join(f"{_text('e.' + c)} IS NOT DISTINCT FROM f.{c}" for c in key)
        parts.append(
            f"SELECT '{dimension}' AS dimension, {shown}, CASE WHEN EXISTS (SELECT 1 FROM {dimension}_extract e WHERE {same}) "
            "THEN 'rejected' ELSE 'unknown' END AS cause, line_count, sales FROM (SELECT "
            f"{', '.join(key)}, count(*) AS line_count, CAST(sum(sales) AS DECIMAL(22,2)) AS sales FROM fact_resolved "
            f"WHERE {dimension}_id IS NULL GROUP BY ALL) f")
    return " UNION ALL ".join(parts)


MISSING_DIMENSION_KEYS = with_star(_missing_keys())


def _completed_facts() -> str:
    """Names and places come from codes here, as only those are shown."""
    place = ["region", "country", "state", "city", "market", "postal_code"]
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM g.{c}" for c in place)
    fits = " AND ".join(f"length(g.{c}) <= 100" for c in place[:-1])
    ctes = ", ".join([
        f"{MODEL_CTES}, {STAR_CTES}",
        "all_customer AS (SELECT customer_code, customer_name FROM dim_customer UNION ALL SELECT c.customer_code, c.customer_name "
        "FROM customer c JOIN segment s USING (segment_id) WHERE length(customer_code) <= 20 AND length(customer_name) <= 50 "
        "AND length(segment_name) <= 50 AND customer_code NOT IN (SELECT customer_code FROM dim_customer))",
        "all_product AS (SELECT product_code, product_name FROM dim_product UNION ALL SELECT p.product_code, replace(product_name, '\"', '') "
        "FROM product p WHERE length(product_code) <= 30 AND length(replace(product_name, '\"', '')) <= 255 "
        "AND product_code NOT IN (SELECT product_code FROM dim_product))",
        f"all_place AS (SELECT {', '.join(place)} FROM dim_ship_address UNION ALL SELECT {', '.join(place)} FROM geo g WHERE {fits} "
        f"AND coalesce(length(postal_code) <= 20, true) AND NOT EXISTS (SELECT 1 FROM dim_ship_address a WHERE {same}))",
    ])
    at = " AND ".join(f"a.{c} = r.{c}" for c in place[:-1]) + " AND a.postal_code IS NOT DISTINCT FROM r.postal_code"
    return (
        f"WITH {ctes} SELECT r.order_code, r.product_code, r.customer_code, c.customer_name, p.product_name, r.region, r.city, "
        "r.order_date_id, r.ship_date_id, r.quantity, r.discount, r.sales, r.profit, r.shipping_cost, r.returned_flag, "
        "NOT r.resolved AS retried FROM fact_resolved r JOIN all_customer c ON c.customer_code = r.customer_code "
        "JOIN all_product p ON p.product_code = r.product_code WHERE r.order_date IS NOT NULL "
        f"AND coalesce(length(r.order_priority) <= 10, true) AND EXISTS (SELECT 1 FROM all_place a WHERE {at})")


COMPLETED_FACTS = _completed_facts()
