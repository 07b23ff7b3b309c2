"""DuckDB SQL stating the expected rows of lake queries, used to test them.

Every statement reads only the raw-zone tables, registered as views under their own
names (batch_fixed_lines, batch_tsv_rows, batch_csv_rows, order_stream_files,
product_catalog), and derives the lake tables in common table expressions that follow
the same rules as the Spark jobs: trimmed fixed-width fields, the exact ``null`` token,
whole-number typing that rejects decimal text, half-up money rounding, UTC month keys,
case-insensitive JSON keys. Expected values are thus computed by a second, independent
engine from the same inputs. DuckDB's session time zone must be UTC.
"""

from __future__ import annotations

from orderlake.schemas import CSV_HEADER, FIXED_WIDTH_LAYOUT, RAW_FIELDS


def _int(x: str, kind: str = "INTEGER") -> str:
    """Whole-number text (surrounding white space allowed) as an integer type, else null."""
    return (f"(CASE WHEN regexp_matches({x}, '^\\s*[+-]?[0-9]+\\s*$') "
            f"THEN TRY_CAST(trim({x}, ' \t\r\n') AS {kind}) END)")


def _money(x: str) -> str:
    return f"TRY_CAST(trim({x}, ' \t\r\n') AS DECIMAL(10,2))"


def _epoch_ts(x: str) -> str:
    return f"make_timestamp({_int(x, 'BIGINT')} * 1000000)"


def _month(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m')"


_ISO = "^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}(:?\\d{2})?)?$"


def _iso_ts(x: str) -> str:
    return (f"(CASE WHEN regexp_matches(trim({x}, ' '), '{_ISO}') THEN "
            f"(TRY_CAST(CASE WHEN regexp_matches(trim({x}, ' '), '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') "
            f"THEN trim({x}, ' ') ELSE trim({x}, ' ') || 'Z' END AS TIMESTAMPTZ) "
            f"AT TIME ZONE 'UTC') END)")


def _key(doc: str, name: str) -> str:
    """JSON text of the value of ``name`` in object ``doc``, matching the key ignoring case."""
    return (f"(CASE WHEN json_type({doc}) = 'OBJECT' THEN json_extract({doc}, '$.\"' || "
            f"list_filter(json_keys({doc}), lambda k: lower(k) = '{name.lower()}')[1] || '\"') END)")


def _text(doc: str, name: str) -> str:
    """Scalar value of ``name`` as text (numbers keep their text); null for JSON null."""
    v = _key(doc, name)
    return (f"(CASE WHEN json_type({v}) IN ('VARCHAR') THEN json_extract_string({v}, '$') "
            f"WHEN json_type({v}) IN ('NULL') OR {v} IS NULL THEN NULL "
            f"ELSE CAST({v} AS VARCHAR) END)")


_FIXED = ",\n    ".join(
    f"nullif(trim(substring(value, {s}, {w}), ' '), '') AS {n}" for n, s, w in FIXED_WIDTH_LAYOUT)
_TSV = ",\n    ".join(f"nullif({n}, 'null') AS {n}" for n in RAW_FIELDS)
_CSV = ",\n    ".join(f"nullif(\"{c}\", 'null') AS {n}" for c, n in zip(CSV_HEADER, RAW_FIELDS))

_ORDER_VALUES = """submitted_at, order_id, customer_id, sales_rep_id, shipping_address_attention,
    shipping_address_address, shipping_address_city, shipping_address_state, shipping_address_zip"""
_REP_VALUES = """sales_rep_id, sales_rep_ssn, sales_rep_first_name, sales_rep_last_name, sales_rep_address,
    sales_rep_city, sales_rep_state, sales_rep_zip, _error_ssn_format"""

LAKE_TABLES_CTE = f"""
WITH fixed AS (
  SELECT {_FIXED},
    source_file AS ingest_file_name FROM batch_fixed_lines
), tsv AS (
  SELECT {_TSV},
    source_file AS ingest_file_name FROM batch_tsv_rows
), csv AS (
  SELECT {_CSV},
    source_file AS ingest_file_name FROM batch_csv_rows
), raw AS (
  SELECT * FROM fixed UNION ALL SELECT * FROM tsv UNION ALL SELECT * FROM csv
), typed_reps AS (
  SELECT sales_rep_id, {_int("replace(sales_rep_ssn, '-', '')", "BIGINT")} AS sales_rep_ssn,
      sales_rep_first_name, sales_rep_last_name, sales_rep_address, sales_rep_city,
      sales_rep_state, {_int("sales_rep_zip")} AS sales_rep_zip, ingest_file_name,
      coalesce(contains(sales_rep_ssn, '-'), false) AS _error_ssn_format FROM raw
), sales_reps AS (
  SELECT sales_rep_id, sales_rep_ssn, sales_rep_first_name, sales_rep_last_name,
    sales_rep_address, sales_rep_city, sales_rep_state, sales_rep_zip,
    min(ingest_file_name) AS ingest_file_name, _error_ssn_format
  FROM typed_reps GROUP BY ALL
), typed_orders AS (
  SELECT {_epoch_ts("submitted_at")} AS submitted_at, order_id, customer_id, sales_rep_id,
      shipping_address_attention, shipping_address_address, shipping_address_city,
      shipping_address_state, {_int("shipping_address_zip")} AS shipping_address_zip,
      ingest_file_name FROM raw
), batch_orders AS (
  SELECT submitted_at, {_month("submitted_at")} AS submitted_yyyy_mm, order_id, customer_id,
    sales_rep_id, shipping_address_attention, shipping_address_address, shipping_address_city,
    shipping_address_state, shipping_address_zip, min(ingest_file_name) AS ingest_file_name
  FROM typed_orders GROUP BY {_ORDER_VALUES}
), batch_line_items AS (
  SELECT order_id, product_id, {_int("product_quantity")} AS product_quantity,
    {_money("product_sold_price")} AS product_sold_price, ingest_file_name FROM raw
), files AS (
  SELECT file_name, arrived_at, body,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS doc
  FROM order_stream_files
), stream_orders AS (
  SELECT {_iso_ts(_text("doc", "submittedAt"))} AS submitted_at,
    {_month(_iso_ts(_text("doc", "submittedAt")))} AS submitted_yyyy_mm,
    {_text("doc", "orderId")} AS order_id, {_text("doc", "customerId")} AS customer_id,
    {_text("doc", "salesRepId")} AS sales_rep_id,
    {_text(_key("doc", "shippingAddress"), "attention")} AS shipping_address_attention,
    {_text(_key("doc", "shippingAddress"), "address")} AS shipping_address_address,
    {_text(_key("doc", "shippingAddress"), "city")} AS shipping_address_city,
    {_text(_key("doc", "shippingAddress"), "state")} AS shipping_address_state,
    {_int(_text(_key("doc", "shippingAddress"), "zip"))} AS shipping_address_zip,
    file_name AS ingest_file_name, arrived_at
  FROM files WHERE doc IS NOT NULL
), stream_products AS (
  SELECT file_name, {_text("doc", "orderId")} AS order_id,
    unnest(CASE WHEN json_type({_key("doc", "products")}) = 'ARRAY'
           THEN json_extract({_key("doc", "products")}, '$[*]') END) AS p
  FROM files WHERE doc IS NOT NULL
), stream_line_items AS (
  SELECT order_id, {_text("p", "productId")} AS product_id,
    {_int(_text("p", "quantity"))} AS product_quantity,
    {_money(_text("p", "soldPrice"))} AS product_sold_price, file_name AS ingest_file_name
  FROM stream_products
), orders AS (
  SELECT * FROM batch_orders
  UNION ALL SELECT * EXCLUDE (arrived_at) FROM stream_orders
), line_items AS (
  SELECT * FROM batch_line_items UNION ALL SELECT * FROM stream_line_items
), catalog AS (
  SELECT * FROM product_catalog
), products AS (
  SELECT _product_id AS product_id, color, model_name, model_number,
    price._base_price AS base_price, price._color_adj AS color_adj, price._size_adj AS size_adj,
    price.usd AS price, size
  FROM product_catalog WHERE price.usd IS NOT NULL
), sales AS (
  SELECT l.order_id, l.product_id, o.sales_rep_id, o.shipping_address_state,
    o.submitted_yyyy_mm, p.color, r.sales_rep_first_name, r.sales_rep_last_name,
    r._error_ssn_format, l.product_quantity, l.product_sold_price, p.price,
    (l.product_sold_price - CAST(p.price AS DECIMAL(10,2))) * l.product_quantity AS profit
  FROM line_items l JOIN products p ON l.product_id = p.product_id
  JOIN orders o ON l.order_id = o.order_id
  JOIN sales_reps r ON o.sales_rep_id = r.sales_rep_id
), product_lines AS (
  SELECT l.order_id, l.product_id, l.product_quantity, l.product_sold_price, p.color,
    p.model_name, p.model_number, p.size, p.price
  FROM line_items l JOIN products p ON l.product_id = p.product_id
), rep_revenue AS (
  SELECT o.sales_rep_id, count(DISTINCT o.order_id) AS orders, count(*) AS lines,
    CAST(sum(l.product_sold_price * l.product_quantity) AS DECIMAL(38,2)) AS revenue,
    CAST(sum((l.product_sold_price - CAST(p.price AS DECIMAL(10,2))) * l.product_quantity)
      AS DECIMAL(38,2)) AS profit
  FROM line_items l JOIN products p ON l.product_id = p.product_id
  JOIN orders o ON l.order_id = o.order_id
  WHERE o.sales_rep_id IS NOT NULL GROUP BY o.sales_rep_id
), totals AS (
  SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS distinct_products,
    CAST(sum(product_quantity) AS BIGINT) AS units,
    CAST(sum(product_sold_price * product_quantity) AS DECIMAL(38,2)) AS amount
  FROM line_items WHERE order_id IS NOT NULL GROUP BY order_id
), monthly AS (
  SELECT shipping_address_state, submitted_yyyy_mm, count(*) AS lines,
    CAST(sum(product_quantity) AS BIGINT) AS units,
    CAST(sum(product_sold_price * product_quantity) AS DECIMAL(38,2)) AS revenue,
    CAST(sum(profit) AS DECIMAL(38,2)) AS profit
  FROM sales GROUP BY ALL
)
"""

_CONTRACT_TABLES = {
    "sales_reps": ("sales_rep_id", False),
    "orders": ("order_id", False),
    "line_items": ("order_id", False),
    "products": ("product_id", True),
}


def _contract_rows(table: str, key: str, priced: bool) -> str:
    rows = [
        f"SELECT '{table}' AS table_name, 'schema' AS rule, CAST(0 AS BIGINT) AS observed, true AS passed",
        f"SELECT '{table}', 'row_count', count(*), count(*) > 0 FROM {table}",
        f"SELECT '{table}', 'null_key', count(*) FILTER (WHERE {key} IS NULL), "
        f"count(*) FILTER (WHERE {key} IS NULL) = 0 FROM {table}",
        f"SELECT '{table}', 'repeated_key', count(*), count(*) = 0 FROM (SELECT {key} FROM {table} "
        f"WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
    ]
    if priced:
        rows.append(f"SELECT '{table}', 'null_price', count(*) FILTER (WHERE price IS NULL), "
                    f"count(*) FILTER (WHERE price IS NULL) = 0 FROM {table}")
    return "\n        UNION ALL ".join(rows)


_CONTRACT_SQL = "\n        UNION ALL ".join(
    _contract_rows(t, k, p) for t, (k, p) in _CONTRACT_TABLES.items())

# Rep ids reachable from each rep id through shared SSNs (transitive closure).
_ENTITY_CTE = """WITH RECURSIVE link AS (
          SELECT DISTINCT a.sales_rep_id AS x, b.sales_rep_id AS y FROM sales_reps a
          JOIN sales_reps b ON a.sales_rep_ssn = b.sales_rep_ssn
          WHERE a.sales_rep_id IS NOT NULL AND b.sales_rep_id IS NOT NULL
          UNION SELECT sales_rep_id, sales_rep_id FROM sales_reps WHERE sales_rep_id IS NOT NULL),
        reach(x, y) AS (SELECT x, y FROM link
          UNION SELECT reach.x, link.y FROM reach JOIN link ON reach.y = link.x)
        """

_RAW_COLS = ", ".join(RAW_FIELDS) + ", ingest_file_name"

# White space trimmed by the audit: space, tab, LF, VT, FF, CR.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

_QUERIES: dict[str, str] = {
    "ingest_fixed_width_orders": f"SELECT {_RAW_COLS} FROM fixed",
    "ingest_tsv_orders": f"SELECT {_RAW_COLS} FROM tsv",
    "ingest_csv_orders": f"SELECT {_RAW_COLS} FROM csv",
    "ingest_batched_orders": f"SELECT {_RAW_COLS} FROM raw",
    "build_sales_reps": "SELECT * FROM sales_reps",
    "build_orders": "SELECT * FROM batch_orders",
    "build_line_items": "SELECT * FROM batch_line_items",
    "build_products": "SELECT * FROM products",
    "product_line_items": "SELECT * FROM product_lines",
    "sales_fact": "SELECT * FROM sales",
    "orders_by_state": """SELECT shipping_address_state, count(*) AS count FROM orders
        GROUP BY 1 ORDER BY count DESC, shipping_address_state ASC NULLS LAST""",
    "sale_price_stats": """SELECT CAST(round(avg(product_sold_price), 6) AS DECIMAL(14,6)) AS avg_sold_price,
        min(product_sold_price) AS min_sold_price, max(product_sold_price) AS max_sold_price
        FROM sales WHERE color = 'green' AND shipping_address_state = 'NC'
        AND _error_ssn_format AND price IS NOT NULL""",
    "top_rep_by_profit": """SELECT sales_rep_first_name, sales_rep_last_name,
        CAST(sum(profit) AS DECIMAL(32,2)) AS total_profit FROM sales GROUP BY 1, 2
        ORDER BY total_profit DESC NULLS LAST, sales_rep_first_name ASC NULLS LAST,
        sales_rep_last_name ASC NULLS LAST LIMIT 1""",
    "price_stats_by_color_state": """SELECT color, shipping_address_state, _error_ssn_format,
        count(*) AS lines, CAST(round(avg(product_sold_price), 6) AS DECIMAL(14,6)) AS avg_sold_price,
        min(product_sold_price) AS min_sold_price, max(product_sold_price) AS max_sold_price
        FROM sales GROUP BY ALL""",
    "monthly_sales_by_state": "SELECT * FROM monthly",
    "state_month_over_month_growth": """SELECT m.shipping_address_state, m.submitted_yyyy_mm,
        m.revenue, p.revenue AS prev_revenue,
        CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0
             THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
        FROM monthly m LEFT JOIN monthly p ON p.shipping_address_state = m.shipping_address_state
        AND p.submitted_yyyy_mm = strftime(CAST(m.submitted_yyyy_mm || '-01' AS DATE)
            - INTERVAL 1 MONTH, '%Y-%m')
        WHERE m.shipping_address_state IS NOT NULL AND m.submitted_yyyy_mm IS NOT NULL""",
    "revenue_by_rep": "SELECT * FROM rep_revenue",
    "top_reps_by_profit_k": """SELECT CAST(row_number() OVER (ORDER BY profit DESC, sales_rep_id)
        AS INTEGER) AS rank, sales_rep_id, profit FROM rep_revenue WHERE profit IS NOT NULL
        ORDER BY profit DESC, sales_rep_id LIMIT 10""",
    "rep_profit_rank_in_state": """SELECT s.sales_rep_state, r.sales_rep_id, r.profit,
        CAST(dense_rank() OVER (PARTITION BY s.sales_rep_state ORDER BY r.profit DESC) AS INTEGER) AS rank
        FROM rep_revenue r LEFT JOIN (SELECT sales_rep_id, min(sales_rep_state) AS sales_rep_state
          FROM sales_reps GROUP BY 1) s ON r.sales_rep_id = s.sales_rep_id
        WHERE r.profit IS NOT NULL""",
    "rep_cumulative_monthly_revenue": """SELECT sales_rep_id, submitted_yyyy_mm, revenue,
        CAST(sum(revenue) OVER (PARTITION BY sales_rep_id ORDER BY submitted_yyyy_mm
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
        FROM (SELECT o.sales_rep_id, o.submitted_yyyy_mm,
          CAST(coalesce(sum(l.product_sold_price * l.product_quantity), 0) AS DECIMAL(38,2)) AS revenue
          FROM line_items l JOIN orders o ON l.order_id = o.order_id
          WHERE o.sales_rep_id IS NOT NULL AND o.submitted_yyyy_mm IS NOT NULL GROUP BY 1, 2)""",
    "profit_by_product": """SELECT product_id, min(color) AS color, min(model_name) AS model_name,
        CAST(sum(product_quantity) AS BIGINT) AS units,
        CAST(sum(product_sold_price * product_quantity) AS DECIMAL(38,2)) AS revenue,
        CAST(sum((product_sold_price - CAST(price AS DECIMAL(10,2))) * product_quantity)
          AS DECIMAL(38,2)) AS profit FROM product_lines GROUP BY product_id""",
    "top_products_by_units": """SELECT year, CAST(rank AS INTEGER) AS rank, product_id, units FROM (
        SELECT year, product_id, units,
          row_number() OVER (PARTITION BY year ORDER BY units DESC, product_id) AS rank
        FROM (SELECT substring(o.submitted_yyyy_mm, 1, 4) AS year, l.product_id,
            CAST(sum(l.product_quantity) AS BIGINT) AS units
          FROM line_items l JOIN orders o ON l.order_id = o.order_id
          WHERE o.submitted_yyyy_mm IS NOT NULL AND l.product_id IS NOT NULL
            AND l.product_quantity IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 20""",
    "color_revenue_share_by_state": """SELECT shipping_address_state, color, revenue,
        CASE WHEN sum(revenue) OVER w IS NOT NULL AND sum(revenue) OVER w <> 0
          THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER w AS DOUBLE) END AS share
        FROM (SELECT shipping_address_state, color,
          CAST(sum(product_sold_price * product_quantity) AS DECIMAL(38,2)) AS revenue
          FROM sales GROUP BY ALL)
        WINDOW w AS (PARTITION BY shipping_address_state)""",
    "below_catalog_sales_by_rep": """SELECT sales_rep_id, count(*) AS lines,
        count(*) FILTER (WHERE profit < 0) AS below_lines,
        CAST(sum(profit) FILTER (WHERE profit < 0) AS DECIMAL(38,2)) AS lost
        FROM sales WHERE profit IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE profit < 0) > 0""",
    "sold_price_outliers": """SELECT order_id, product_id, product_sold_price, price,
        CAST(product_sold_price AS DOUBLE) / price AS ratio FROM product_lines
        WHERE product_sold_price IS NOT NULL AND price > 0
        AND (CAST(product_sold_price AS DOUBLE) / price < 0.5
             OR CAST(product_sold_price AS DOUBLE) / price > 2.0)""",
    "exact_sold_price_median_by_state": """SELECT shipping_address_state, count(*) AS lines,
        CAST(round(CAST(quantile_cont(CAST(product_sold_price * 100 AS BIGINT), 0.5) AS DECIMAL(21,1))
          / 100, 3) AS DECIMAL(11,3)) AS median
        FROM sales WHERE product_sold_price IS NOT NULL GROUP BY 1""",
    "order_totals": "SELECT * FROM totals",
    "basket_size_distribution": """SELECT substring(f.m, 1, 4) AS year, t.lines, count(*) AS orders
        FROM totals t LEFT JOIN (SELECT order_id, min(submitted_yyyy_mm) AS m FROM orders
          WHERE order_id IS NOT NULL GROUP BY 1) f ON t.order_id = f.order_id GROUP BY 1, 2""",
    "customer_order_summary": """SELECT c.customer_id, c.orders, c.first_order_at, c.last_order_at, s.spend
        FROM (SELECT customer_id, count(DISTINCT order_id) AS orders,
            min(submitted_at) AS first_order_at, max(submitted_at) AS last_order_at
          FROM orders WHERE customer_id IS NOT NULL GROUP BY 1) c
        LEFT JOIN (SELECT p.customer_id, CAST(sum(t.amount) AS DECIMAL(38,2)) AS spend
          FROM (SELECT DISTINCT customer_id, order_id FROM orders
            WHERE customer_id IS NOT NULL AND order_id IS NOT NULL) p
          JOIN totals t ON p.order_id = t.order_id GROUP BY 1) s ON c.customer_id = s.customer_id""",
    "repeat_customers_by_year": """WITH y AS (SELECT DISTINCT customer_id,
          substring(submitted_yyyy_mm, 1, 4) AS year FROM orders
          WHERE customer_id IS NOT NULL AND submitted_yyyy_mm IS NOT NULL)
        SELECT y.year, count(*) AS customers,
          count(*) FILTER (WHERE EXISTS (SELECT 1 FROM y e WHERE e.customer_id = y.customer_id
            AND e.year < y.year)) AS returning FROM y GROUP BY 1""",
    "first_order_cohort_retention": """WITH m AS (SELECT DISTINCT customer_id, submitted_yyyy_mm
          FROM orders WHERE customer_id IS NOT NULL AND submitted_yyyy_mm IS NOT NULL),
        c AS (SELECT customer_id, min(submitted_yyyy_mm) AS cohort FROM m GROUP BY 1)
        SELECT c.cohort, CAST((CAST(substring(m.submitted_yyyy_mm, 1, 4) AS INTEGER) * 12
            + CAST(substring(m.submitted_yyyy_mm, 6, 2) AS INTEGER))
          - (CAST(substring(c.cohort, 1, 4) AS INTEGER) * 12
            + CAST(substring(c.cohort, 6, 2) AS INTEGER)) AS INTEGER) AS months_after,
          count(*) AS customers FROM m JOIN c ON m.customer_id = c.customer_id GROUP BY 1, 2""",
    "orders_by_state_month": """SELECT shipping_address_state, submitted_yyyy_mm, count(*) AS order_rows,
        count(DISTINCT order_id) AS distinct_orders FROM orders GROUP BY ALL""",
    "daily_order_volume": """SELECT CAST(submitted_at AS DATE) AS order_date, count(*) AS order_rows,
        count(DISTINCT order_id) AS distinct_orders FROM orders WHERE submitted_at IS NOT NULL GROUP BY 1""",
    "hour_of_day_profile": """SELECT year, hour, orders,
        CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY year) AS share
        FROM (SELECT CAST(year(submitted_at) AS INTEGER) AS year,
            CAST(hour(submitted_at) AS INTEGER) AS hour, count(*) AS orders
          FROM (SELECT DISTINCT order_id, submitted_at FROM orders
            WHERE order_id IS NOT NULL AND submitted_at IS NOT NULL) GROUP BY 1, 2)""",
    "rep_vs_ship_state_matrix": """SELECT r.sales_rep_state, o.shipping_address_state,
        count(*) AS joined_rows FROM orders o JOIN sales_reps r ON o.sales_rep_id = r.sales_rep_id
        GROUP BY 1, 2""",
    "ssn_format_by_state": """SELECT s.sales_rep_state, coalesce(a.reps, 0) AS reps,
        coalesce(a.flagged, 0) AS flagged,
        CASE WHEN coalesce(a.reps, 0) > 0 THEN CAST(a.flagged AS DOUBLE) / a.reps END AS flagged_share
        FROM (SELECT DISTINCT sales_rep_state FROM sales_reps) s
        LEFT JOIN (SELECT sales_rep_state, count(*) AS reps, count(*) FILTER (WHERE f) AS flagged
          FROM (SELECT sales_rep_state, sales_rep_id, bool_or(_error_ssn_format) AS f
            FROM sales_reps WHERE sales_rep_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1) a
        ON s.sales_rep_state IS NOT DISTINCT FROM a.sales_rep_state""",
    "product_pairs_in_orders": """WITH b AS (SELECT DISTINCT order_id, product_id FROM line_items
          WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
        SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
        FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
        GROUP BY 1, 2 HAVING count(*) >= 2""",
    "batch_ingest_counts": """SELECT ingest_file_name, count(*) AS rows,
        count(DISTINCT order_id) AS distinct_orders,
        count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
        count(*) FILTER (WHERE product_sold_price IS NULL) AS null_prices FROM raw GROUP BY 1""",
    "fixed_width_record_audit": """SELECT source_file, value, line_length,
        CASE WHEN line_length = 0 THEN 'empty' WHEN line_length < 409 THEN 'short' ELSE 'long' END AS issue
        FROM (SELECT source_file, value, CAST(length(regexp_replace(value, '\\r$', '')) AS INTEGER)
          AS line_length FROM batch_fixed_lines) WHERE line_length <> 409""",
    "cross_file_order_duplicates": """SELECT order_id, count(DISTINCT ingest_file_name) AS file_count,
        min(ingest_file_name) AS first_file, max(ingest_file_name) AS last_file FROM raw
        WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT ingest_file_name) >= 2""",
    "rep_identity_conflicts": """SELECT sales_rep_id, count(*) AS versions,
        count(DISTINCT _error_ssn_format) AS ssn_spellings,
        count(DISTINCT coalesce(sales_rep_address, chr(0) || 'null')) AS addresses
        FROM sales_reps WHERE sales_rep_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2""",
    "order_identity_conflicts": """SELECT order_id, count(*) AS versions,
        count(DISTINCT ingest_file_name) AS files FROM orders WHERE order_id IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 2""",
    "repeated_line_items": """SELECT ingest_file_name, order_id, product_id, product_quantity,
        product_sold_price, count(*) AS occurrences FROM batch_line_items GROUP BY ALL
        HAVING count(*) >= 2""",
    "orphan_line_items": """SELECT l.ingest_file_name, l.order_id, l.product_id,
        NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = l.order_id) AS missing_order,
        NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) AS missing_product
        FROM line_items l WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = l.order_id)
        OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)""",
    "orders_without_lines": """SELECT order_id, min(submitted_yyyy_mm) AS submitted_yyyy_mm
        FROM orders o WHERE order_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM line_items l WHERE l.order_id = o.order_id) GROUP BY 1""",
    "unknown_rep_orders": """SELECT order_id, sales_rep_id, ingest_file_name FROM orders o
        WHERE NOT EXISTS (SELECT 1 FROM sales_reps r WHERE r.sales_rep_id = o.sales_rep_id)""",
    "unpriced_products": """SELECT c.product_id, CASE WHEN c.no_price > 0 THEN 'no_price' ELSE 'no_usd' END
        AS reason, coalesce(l.n, 0) AS lines
        FROM (SELECT _product_id AS product_id, count(*) FILTER (WHERE price IS NULL) AS no_price,
            count(*) FILTER (WHERE price.usd IS NOT NULL) AS priced FROM catalog GROUP BY 1) c
        LEFT JOIN (SELECT product_id, count(*) AS n FROM line_items GROUP BY 1) l
          ON c.product_id = l.product_id WHERE c.priced = 0""",
    "duplicate_catalog_products": """SELECT _product_id AS product_id, count(*) AS listings,
        count(DISTINCT price.usd) AS distinct_usd,
        count(DISTINCT (color, model_name, model_number, size, price)) = 1 AS identical
        FROM catalog GROUP BY 1 HAVING count(*) >= 2""",
    "quarantine_untypable_lines": """SELECT ingest_file_name, order_id, product_id,
        f.field AS field, f.raw_value AS raw_value FROM (
        SELECT ingest_file_name, order_id, product_id, unnest([
          CASE WHEN submitted_at IS NOT NULL AND {epoch} IS NULL
            THEN {{'field': 'submitted_at', 'raw_value': submitted_at}} END,
          CASE WHEN sales_rep_ssn IS NOT NULL AND {ssn} IS NULL
            THEN {{'field': 'sales_rep_ssn', 'raw_value': sales_rep_ssn}} END,
          CASE WHEN sales_rep_zip IS NOT NULL AND {rzip} IS NULL
            THEN {{'field': 'sales_rep_zip', 'raw_value': sales_rep_zip}} END,
          CASE WHEN shipping_address_zip IS NOT NULL AND {szip} IS NULL
            THEN {{'field': 'shipping_address_zip', 'raw_value': shipping_address_zip}} END,
          CASE WHEN product_quantity IS NOT NULL AND {qty} IS NULL
            THEN {{'field': 'product_quantity', 'raw_value': product_quantity}} END,
          CASE WHEN product_sold_price IS NOT NULL AND {price} IS NULL
            THEN {{'field': 'product_sold_price', 'raw_value': product_sold_price}} END
        ]) AS f FROM raw) WHERE f IS NOT NULL""".format(
        epoch=_int("submitted_at", "BIGINT"), ssn=_int("replace(sales_rep_ssn, '-', '')", "BIGINT"),
        rzip=_int("sales_rep_zip"), szip=_int("shipping_address_zip"), qty=_int("product_quantity"),
        price=_money("product_sold_price")),
    "sales_reps_history": """SELECT sales_rep_id, sales_rep_ssn, sales_rep_address, _error_ssn_format,
        valid_from, last_seen,
        coalesce(last_seen = max(last_seen) OVER (PARTITION BY sales_rep_id), false) AS is_current
        FROM (SELECT sales_rep_id, sales_rep_ssn, sales_rep_first_name, sales_rep_last_name,
            sales_rep_address, sales_rep_city, sales_rep_state, sales_rep_zip, _error_ssn_format,
            min(seen) AS valid_from, max(seen) AS last_seen
          FROM (SELECT sales_rep_id, {ssn} AS sales_rep_ssn, sales_rep_first_name,
              sales_rep_last_name, sales_rep_address, sales_rep_city, sales_rep_state,
              {rzip} AS sales_rep_zip, coalesce(contains(sales_rep_ssn, '-'), false) AS _error_ssn_format,
              {seen} AS seen FROM raw) GROUP BY ALL)""".format(
        ssn=_int("replace(sales_rep_ssn, '-', '')", "BIGINT"), rzip=_int("sales_rep_zip"),
        seen=_epoch_ts("submitted_at")),
    "stream_orders": "SELECT * EXCLUDE (arrived_at) FROM stream_orders",
    "stream_line_items": "SELECT * FROM stream_line_items",
    "stream_orders_by_state_running": """SELECT shipping_address_state, count(*) AS order_count
        FROM stream_orders GROUP BY 1""",
    "stream_late_orders": """SELECT ingest_file_name, order_id, submitted_at, arrived_at,
        submitted_yyyy_mm, CAST(floor((epoch_us(arrived_at) - epoch_us(submitted_at)) / 1000000) AS BIGINT)
        AS lag_seconds FROM (SELECT * REPLACE (CAST(arrived_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrived_at)
        FROM stream_orders) WHERE submitted_at IS NOT NULL
        AND arrived_at > submitted_at + INTERVAL 24 HOUR""",
    "stream_enriched_line_profit": """SELECT l.ingest_file_name, l.order_id, l.product_id,
        l.product_quantity, l.product_sold_price, p.price,
        (l.product_sold_price - CAST(p.price AS DECIMAL(10,2))) * l.product_quantity AS profit
        FROM stream_line_items l JOIN products p ON l.product_id = p.product_id""",
    "stream_hourly_order_counts": """SELECT date_trunc('hour', o.submitted_at) AS window_start,
        count(*) AS order_count, CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(38,2)) AS revenue
        FROM stream_orders o LEFT JOIN (SELECT ingest_file_name,
          sum(product_sold_price * product_quantity) AS revenue FROM stream_line_items GROUP BY 1) r
        ON o.ingest_file_name = r.ingest_file_name
        WHERE o.submitted_at IS NOT NULL GROUP BY 1""",
    "stream_dedup_resent_orders": """SELECT order_id, submitted_at, submitted_yyyy_mm, customer_id,
        sales_rep_id, shipping_address_state, ingest_file_name FROM (
          SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, ingest_file_name) AS rn
          FROM stream_orders WHERE order_id IS NOT NULL) WHERE rn = 1""",
    "upsert_orders_from_stream": """SELECT order_id, submitted_at, submitted_yyyy_mm, customer_id,
        sales_rep_id, shipping_address_state, ingest_file_name FROM batch_orders b
        WHERE NOT EXISTS (SELECT 1 FROM stream_orders s WHERE s.order_id = b.order_id)
        UNION ALL
        SELECT order_id, submitted_at, submitted_yyyy_mm, customer_id, sales_rep_id,
          shipping_address_state, ingest_file_name FROM (
          SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY arrived_at DESC, ingest_file_name DESC) AS rn
          FROM stream_orders WHERE order_id IS NOT NULL) WHERE rn = 1""",
    "null_token_audit": f"""SELECT ingest_file_name, field,
        count(*) FILTER (WHERE v IS NULL) AS nulls,
        count(*) FILTER (WHERE lower(trim(v, {_WS})) IN ('null', 'none', 'n/a', '')) AS marker_like,
        count(*) FILTER (WHERE trim(v, {_WS}) <> v) AS padded
        FROM (SELECT ingest_file_name, {", ".join(RAW_FIELDS)} FROM raw)
          UNPIVOT INCLUDE NULLS (v FOR field IN ({", ".join(RAW_FIELDS)}))
        GROUP BY 1, 2""",
    "late_arrivals_by_month": """SELECT submitted_yyyy_mm, count(*) AS streamed_orders,
        count(*) FILTER (WHERE strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m') > submitted_yyyy_mm)
          AS arrived_after_close,
        CAST(count(*) FILTER (WHERE strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m') > submitted_yyyy_mm)
          AS DOUBLE) / count(*) AS late_share
        FROM stream_orders WHERE submitted_yyyy_mm IS NOT NULL GROUP BY 1""",
    "incremental_batch_file_load": """SELECT ingest_file_name, count(*) AS rows_loaded FROM raw
        GROUP BY 1""",
    "rebuild_month_partition": """SELECT submitted_yyyy_mm, count(*) AS order_rows FROM (
        SELECT submitted_yyyy_mm FROM batch_orders
        UNION ALL SELECT submitted_yyyy_mm FROM stream_orders
        WHERE submitted_yyyy_mm IS DISTINCT FROM (SELECT max(submitted_yyyy_mm) FROM batch_orders))
        GROUP BY 1""",
    "retract_source_file": f"""WITH f AS (SELECT max(source_file) AS name FROM batch_tsv_rows),
        r AS (SELECT * FROM raw WHERE ingest_file_name <> (SELECT name FROM f))
        SELECT 'batched_orders' AS table_name, ingest_file_name, count(*) AS row_count FROM r GROUP BY 2
        UNION ALL SELECT 'line_items', ingest_file_name, count(*) FROM r GROUP BY 2
        UNION ALL SELECT 'orders', file, count(*) FROM (SELECT min(ingest_file_name) AS file FROM typed_orders
          WHERE ingest_file_name <> (SELECT name FROM f) GROUP BY {_ORDER_VALUES}) GROUP BY 2
        UNION ALL SELECT 'sales_reps', file, count(*) FROM (SELECT min(ingest_file_name) AS file FROM typed_reps
          WHERE ingest_file_name <> (SELECT name FROM f) GROUP BY {_REP_VALUES}) GROUP BY 2""",
    "anonymize_inactive_customers": """WITH gone AS (SELECT customer_id FROM orders WHERE customer_id IS NOT NULL
          GROUP BY 1 HAVING max(submitted_at) < TIMESTAMP '2019-01-01'),
        marked AS (SELECT *, coalesce(customer_id IN (SELECT customer_id FROM gone), false)
            OR (customer_id IS NULL AND order_id IS NOT NULL AND order_id IN (SELECT order_id FROM orders
              WHERE order_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM gone))) AS hidden FROM orders)
        SELECT order_id, submitted_at, CASE WHEN NOT hidden THEN customer_id END AS customer_id, sales_rep_id,
          CASE WHEN NOT hidden THEN shipping_address_attention END AS shipping_address_attention,
          CASE WHEN NOT hidden THEN shipping_address_address END AS shipping_address_address,
          CASE WHEN NOT hidden THEN shipping_address_city END AS shipping_address_city, shipping_address_state,
          CASE WHEN NOT hidden THEN shipping_address_zip END AS shipping_address_zip, ingest_file_name FROM marked""",
    "stream_load_compaction": """SELECT submitted_yyyy_mm, count(*) FILTER (WHERE history) AS history_rows,
          count(*) FILTER (WHERE NOT history) AS streamed_rows,
          CAST(bool_or(NOT history) AS BIGINT) AS stream_loads
        FROM (SELECT submitted_yyyy_mm, true AS history FROM batch_orders
          UNION ALL SELECT submitted_yyyy_mm, false FROM stream_orders) GROUP BY 1""",
    "check_table_contracts": _CONTRACT_SQL,
    "full_load_and_answer": """SELECT 'sales_reps' AS table_name, count(*) AS row_count FROM sales_reps
        UNION ALL SELECT 'orders', count(*) FROM orders
        UNION ALL SELECT 'line_items', count(*) FROM line_items
        UNION ALL SELECT 'products', count(*) FROM products""",
    "stream_restart_resume": """SELECT 'orders' AS table_name, count(*) AS streamed_rows,
          count(DISTINCT ingest_file_name) AS streamed_files FROM stream_orders
        UNION ALL SELECT 'line_items', count(*), count(DISTINCT ingest_file_name) FROM stream_line_items""",
    "stream_reset_reload": """SELECT 'orders' AS table_name, count(*) AS streamed_rows,
          count(DISTINCT ingest_file_name) AS streamed_files,
          (SELECT count(*) FROM batch_orders) AS history_rows FROM stream_orders
        UNION ALL SELECT 'line_items', count(*), count(DISTINCT ingest_file_name),
          (SELECT count(*) FROM batch_line_items) FROM stream_line_items""",
    "stream_quarantine_bad_files": f"""SELECT file_name, arrived_at AT TIME ZONE 'UTC' AS arrived_at,
        reason, body FROM (
        SELECT file_name, arrived_at, body,
          CASE WHEN doc IS NULL THEN 'invalid_json'
               WHEN {_text("doc", "orderId")} IS NULL OR trim({_text("doc", "orderId")}, ' ') = ''
                 THEN 'missing_order_id'
               WHEN {_iso_ts(_text("doc", "submittedAt"))} IS NULL THEN 'bad_submitted_at' END AS reason
        FROM files) WHERE reason IS NOT NULL""",
    "rep_entity_resolution": _ENTITY_CTE + """SELECT x AS sales_rep_id, min(y) AS entity_id,
        count(DISTINCT y) AS entity_reps FROM reach GROUP BY x""",
    "sales_by_rep_entity": _ENTITY_CTE + """, entity AS (SELECT x AS sales_rep_id, min(y) AS entity_id
          FROM reach GROUP BY x),
        per_rep AS (SELECT sales_rep_id, profit FROM rep_revenue)
        SELECT e.entity_id, count(*) AS rep_ids, CAST(sum(p.profit) AS DECIMAL(38,2)) AS total_profit
        FROM per_rep p JOIN entity e ON p.sales_rep_id = e.sales_rep_id GROUP BY 1
        ORDER BY total_profit DESC NULLS LAST, entity_id""",
}
_QUERIES["answer_from_stored_lake"] = " UNION ALL BY NAME ".join(
    f"SELECT {i} AS question, * FROM ({_QUERIES[name]})" for i, name in enumerate(("orders_by_state", "sale_price_stats", "top_rep_by_profit"), 1))

_CHANGING = [c.strip() for c in _ORDER_VALUES.split(",") if c.strip() not in ("submitted_at", "order_id")]
_LARGEST = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _ORDER_VALUES.split(","))
_BEFORE_ALL = -9 * 10**18  # microseconds

# Queries on the current version of each order. ``files`` also has the later changes of orders.
_CURRENT_CTE = f"""WITH versions AS (
          SELECT true AS streamed, arrived_at, ingest_file_name, submitted_yyyy_mm, {_ORDER_VALUES} FROM stream_orders
          UNION ALL SELECT DISTINCT false, NULL, ingest_file_name, {_month("submitted_at")}, {_ORDER_VALUES} FROM typed_orders),
        current_orders AS (SELECT order_id, submitted_at, submitted_yyyy_mm, customer_id, sales_rep_id, shipping_address_attention,
            shipping_address_address, shipping_address_city, shipping_address_state, shipping_address_zip, ingest_file_name
          FROM versions WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY streamed DESC, arrived_at DESC NULLS LAST, ingest_file_name DESC,
            {_LARGEST}) = 1),
        documents AS (SELECT o.*, l.products FROM current_orders o LEFT JOIN (
            SELECT order_id, ingest_file_name, list({{'product_id': product_id, 'quantity': product_quantity, 'sold_price': product_sold_price}}
              ORDER BY product_id NULLS FIRST, product_quantity NULLS FIRST, product_sold_price NULLS FIRST) AS products
            FROM line_items WHERE order_id IS NOT NULL GROUP BY 1, 2) l USING (order_id, ingest_file_name))
        """
_CURRENT_QUERIES = {
    "current_orders": "SELECT * FROM current_orders",
    "order_documents": """SELECT order_id, submitted_at, customer_id, sales_rep_id,
        {'attention': shipping_address_attention, 'address': shipping_address_address, 'city': shipping_address_city,
         'state': shipping_address_state, 'zip': shipping_address_zip} AS shipping_address, coalesce(products, []) AS products
        FROM documents""",
    # every version's values in long form, each set against those of the version before
    "order_change_log": f""", history AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY streamed, arrived_at, ingest_file_name) AS i FROM (
            SELECT * FROM versions WHERE streamed AND order_id IS NOT NULL
            UNION ALL (SELECT * FROM versions WHERE NOT streamed AND order_id IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_file_name DESC, {_LARGEST}) = 1))),
        sums AS (SELECT h.order_id, i, product_id, sum(product_quantity)::VARCHAR AS quantity, sum(product_sold_price * product_quantity)::DECIMAL(38,2)::VARCHAR AS amount
          FROM history h JOIN line_items l ON h.order_id = l.order_id AND h.ingest_file_name = l.ingest_file_name WHERE product_id IS NOT NULL GROUP BY ALL),
        facts AS (SELECT order_id, i, 'product_quantity' AS field, product_id, quantity AS value FROM sums
          UNION ALL SELECT order_id, i, 'product_amount', product_id, amount FROM sums
          UNION ALL SELECT order_id, i, 'submitted_at', NULL, CAST(floor(epoch(submitted_at)) AS BIGINT)::VARCHAR FROM history
          {" ".join(f"UNION ALL SELECT order_id, i, '{c}', NULL, {c}::VARCHAR FROM history" for c in _CHANGING)}),
        pairs AS (SELECT order_id, i, field, product_id, max(old) AS old_value, max(new) AS new_value FROM (
            SELECT order_id, i, field, product_id, NULL AS old, value AS new FROM facts
            UNION ALL SELECT order_id, i + 1, field, product_id, value, NULL FROM facts) GROUP BY ALL)
        SELECT p.order_id, arrived_at AS changed_at, ingest_file_name, field, product_id, old_value, new_value
        FROM pairs p JOIN history h ON p.order_id = h.order_id AND p.i = h.i WHERE p.i > 1 AND old_value IS DISTINCT FROM new_value""",
    # every state from scratch
    "monthly_sales_revisions": f""", taken AS (SELECT '' AS month UNION ALL SELECT DISTINCT {_month("arrived_at")} FROM files WHERE arrived_at IS NOT NULL),
        states AS (SELECT month, v.* FROM taken JOIN versions v ON NOT streamed OR {_month("arrived_at")} <= month WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY month, order_id ORDER BY streamed DESC, arrived_at DESC NULLS LAST, ingest_file_name DESC, {_LARGEST}) = 1),
        amounts AS (SELECT order_id, ingest_file_name, sum(product_sold_price * product_quantity) AS amount FROM line_items GROUP BY ALL),
        figures AS (SELECT month, submitted_yyyy_mm, count(*) AS orders, coalesce(sum(amount), 0) AS revenue
          FROM states LEFT JOIN amounts USING (order_id, ingest_file_name) GROUP BY ALL),
        shown AS (SELECT t.month, f.submitted_yyyy_mm FROM taken t JOIN figures f ON f.month <= t.month GROUP BY ALL),
        filled AS (SELECT s.month, s.submitted_yyyy_mm, coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue
          FROM shown s LEFT JOIN figures f ON s.month = f.month AND s.submitted_yyyy_mm IS NOT DISTINCT FROM f.submitted_yyyy_mm)
        SELECT * FROM (SELECT month AS as_of_yyyy_mm, submitted_yyyy_mm, orders, revenue,
            orders - lag(orders, 1, 0) OVER before AS orders_change, CAST(revenue - lag(revenue, 1, 0) OVER before AS DECIMAL(38,2)) AS revenue_change
          FROM filled WINDOW before AS (PARTITION BY submitted_yyyy_mm ORDER BY month)) WHERE as_of_yyyy_mm != ''""",
    "sales_at_order_time": f""", records AS (SELECT sales_rep_id, coalesce(epoch_us({_epoch_ts("submitted_at")}), {_BEFORE_ALL}) AS seen_at,
            sales_rep_first_name, sales_rep_last_name, sales_rep_state, coalesce(contains(sales_rep_ssn, '-'), false) AS _error_ssn_format
          FROM raw WHERE sales_rep_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sales_rep_id, seen_at ORDER BY sales_rep_first_name DESC NULLS LAST,
            sales_rep_last_name DESC NULLS LAST, sales_rep_state DESC NULLS LAST, _error_ssn_format DESC) = 1),
        earliest AS (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY sales_rep_id ORDER BY seen_at) = 1),
        priced AS (SELECT product_id, min(color) AS color, min(price) AS price FROM products GROUP BY 1),
        lines AS (SELECT *, unnest(products) AS line, coalesce(epoch_us(submitted_at), {_BEFORE_ALL}) AS asked_at FROM documents)
        SELECT order_id, line.product_id AS product_id, l.sales_rep_id, shipping_address_state, submitted_yyyy_mm,
          {", ".join(f"CASE WHEN r.seen_at IS NULL THEN e.{c} ELSE r.{c} END AS {c}" for c in ("sales_rep_first_name", "sales_rep_last_name", "sales_rep_state", "_error_ssn_format"))},
          color, line.quantity AS product_quantity, line.sold_price AS product_sold_price, price,
          (line.sold_price - CAST(price AS DECIMAL(10,2))) * line.quantity AS profit
        FROM lines l ASOF LEFT JOIN records r ON l.sales_rep_id = r.sales_rep_id AND l.asked_at >= r.seen_at
        LEFT JOIN earliest e ON l.sales_rep_id = e.sales_rep_id LEFT JOIN priced p ON p.product_id = line.product_id""",
}
_ALL_FILES = "(SELECT * FROM order_stream_files UNION ALL SELECT * FROM order_update_files)"


def _statement(body: str) -> str:
    body = body.lstrip()
    if body.upper().startswith("WITH RECURSIVE"):
        return LAKE_TABLES_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + ", " + body[14:]
    if body.upper().startswith("WITH"):
        return LAKE_TABLES_CTE + ", " + body[4:]
    return LAKE_TABLES_CTE + body


# Queries whose rows carry the load time (ingested_at): the statements give every other
# column, and tests compare on those.
LOAD_TIME_QUERIES = frozenset({
    "ingest_fixed_width_orders", "ingest_tsv_orders", "ingest_csv_orders",
    "ingest_batched_orders", "build_sales_reps", "build_orders", "build_line_items",
    "stream_orders", "stream_line_items",
})

# Query name -> complete DuckDB statement over the raw-zone views.
REFERENCE_SQL_ALL: dict[str, str] = {name: _statement(body) for name, body in _QUERIES.items()} | {
    name: _statement(_CURRENT_CTE + body).replace("FROM order_stream_files\n", f"FROM {_ALL_FILES}\n") for name, body in _CURRENT_QUERIES.items()}

# Statements that give a query's complete rows, load time included where there is one.
REFERENCE_SQL: dict[str, str] = {
    name: sql for name, sql in REFERENCE_SQL_ALL.items() if name not in LOAD_TIME_QUERIES
}
