"""Expected-result SQL (DuckDB dialect) for the cleaning, used by the tests as an independent check.

It restates the cleaning over a view named ``order_lines_raw`` with a different technique from the
Spark plan: dates are taken apart with named regular-expression groups and assembled with
``make_timestamp``, and each step is a CTE over the rows the previous step left. The constants are
built once from small helpers so that each step reads like its rule.
"""

from __future__ import annotations

from ..functions.text import MISSING_TOKENS
from ..schema import EXPORT_COLUMNS, FILL_TEXT_COLUMNS, NUMERIC_COLUMNS

_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(\.[0-9]{1,9})?)?Z?)?"
_SHORT = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_FULL = (
    "['january','february','march','april','may','june','july','august','september',"
    "'october','november','december']"
)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _num(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN CAST({s} AS DOUBLE) END)"


def _ts(y: str, m: str, d: str, g: str) -> str:
    """make_timestamp from date parts and the time fields of struct ``g`` (hh, mi, ss, fr)."""
    hh = f"coalesce(CAST(nullif({g}.hh, '') AS INTEGER), 0)"
    mi = f"coalesce(CAST(nullif({g}.mi, '') AS INTEGER), 0)"
    ss = f"CAST(coalesce(nullif({g}.ss, ''), '0') || substr({g}.fr, 1, 7) AS DOUBLE)"
    return (
        f"(CASE WHEN {hh} < 24 AND {mi} < 60 AND {ss} < 60 THEN "
        f"try(make_timestamp(CAST({y} AS BIGINT), CAST({m} AS BIGINT), CAST({d} AS BIGINT), {hh}, {mi}, {ss})) END)"
    )


def _month(name: str, full: bool) -> str:
    short = f"nullif(coalesce(list_position({_SHORT}, lower({name})), 0), 0)"
    if not full:
        return short
    return f"coalesce({short}, nullif(coalesce(list_position({_FULL}, lower({name})), 0), 0))"


def _parse_date(c: str) -> str:
    s = _strip(c)
    tn = ["'hh'", "'mi'", "'ss'", "'fr'"]

    def ex(pattern: str, names: list[str]) -> str:
        return f"regexp_extract({s}, '^{pattern}{_TIME}$', [{', '.join(names + tn)}])"

    def full(pattern: str) -> str:
        return f"regexp_full_match({s}, '{pattern}{_TIME}')"

    ymd_dash = ex("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", ["'y'", "'m'", "'d'"])
    ymd_slash = ex("([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", ["'y'", "'m'", "'d'"])
    ymd_compact = ex("([0-9]{4})([0-9]{2})([0-9]{2})", ["'y'", "'m'", "'d'"])
    dmy = ex(r"([0-9]{1,2})([/.\-])([0-9]{1,2})([/.\-])([0-9]{4})", ["'a'", "'s1'", "'b'", "'s2'", "'y'"])
    dmy_short = ex("([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", ["'d'", "'m'", "'y'"])
    d_mon_dash = ex("([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})", ["'d'", "'n'", "'y'"])
    d_mon_space = ex("([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})", ["'d'", "'n'", "'y'"])
    mon_d_y = ex("([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", ["'n'", "'d'", "'y'"])
    return f"""(CASE
      WHEN {full("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")} THEN {_ts(f"{ymd_dash}.y", f"{ymd_dash}.m", f"{ymd_dash}.d", ymd_dash)}
      WHEN {full("([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})")} THEN {_ts(f"{ymd_slash}.y", f"{ymd_slash}.m", f"{ymd_slash}.d", ymd_slash)}
      WHEN {full("([0-9]{4})([0-9]{2})([0-9]{2})")} THEN {_ts(f"{ymd_compact}.y", f"{ymd_compact}.m", f"{ymd_compact}.d", ymd_compact)}
      WHEN {full(r"([0-9]{1,2})([/.\-])([0-9]{1,2})([/.\-])([0-9]{4})")} AND {dmy}.s1 = {dmy}.s2
        THEN coalesce({_ts(f"{dmy}.y", f"{dmy}.b", f"{dmy}.a", dmy)}, {_ts(f"{dmy}.y", f"{dmy}.a", f"{dmy}.b", dmy)})
      WHEN {full("([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})")} THEN {_ts(f"2000 + CAST({dmy_short}.y AS INTEGER)", f"{dmy_short}.m", f"{dmy_short}.d", dmy_short)}
      WHEN {full("([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})")} THEN {_ts(f"{d_mon_dash}.y", _month(f"{d_mon_dash}.n", False), f"{d_mon_dash}.d", d_mon_dash)}
      WHEN {full("([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})")} THEN {_ts(f"{d_mon_space}.y", _month(f"{d_mon_space}.n", True), f"{d_mon_space}.d", d_mon_space)}
      WHEN {full("([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})")} THEN {_ts(f"{mon_d_y}.y", _month(f"{mon_d_y}.n", True), f"{mon_d_y}.d", mon_d_y)}
    END)"""


def _typed_select() -> str:
    cols = []
    for c in EXPORT_COLUMNS:
        e = _tok(c)
        cols.append(f"{_num(e) if c in NUMERIC_COLUMNS else e} AS {c}")
    return ", ".join(cols + ["source_file", "received_at"])


# Raw lines with missing-value tokens as nulls and the five numeric columns as doubles.
TYPED_LINES_SQL = f"SELECT {_typed_select()} FROM order_lines_raw"

_GENDER = (
    "CASE WHEN lower({s}) IN ('m', 'male') THEN 'Male' "
    "WHEN lower({s}) IN ('f', 'female') THEN 'Female' ELSE 'Other' END"
).format(s=_strip("customer_gender"))
_FILLS = ", ".join(f"coalesce(nullif({_strip(c)}, ''), 'Unknown') AS {c}" for c in FILL_TEXT_COLUMNS)

_STEPS = f"""
typed AS ({TYPED_LINES_SQL}),
keyed AS (SELECT * FROM typed WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
positive AS (SELECT * FROM keyed WHERE quantity > 0),
price_median AS (SELECT median(unit_price) AS m FROM positive),
priced AS (SELECT * REPLACE (coalesce(unit_price, (SELECT m FROM price_median)) AS unit_price) FROM positive),
nonneg AS (SELECT * FROM priced WHERE unit_price >= 0),
filled AS (SELECT * REPLACE (coalesce(total_amount, quantity * unit_price) AS total_amount,
                             coalesce(discount, 0.0) AS discount) FROM nonneg),
age_median AS (SELECT median(customer_age) AS m FROM filled),
aged AS (SELECT * REPLACE (coalesce(customer_age, (SELECT m FROM age_median)) AS customer_age) FROM filled),
dated AS (SELECT * REPLACE ({_parse_date('order_date')} AS order_date,
                            {_parse_date('delivery_date')} AS delivery_date) FROM aged),
valid AS (SELECT * FROM dated WHERE order_date IS NOT NULL),
normal AS (SELECT * REPLACE (coalesce(delivery_date, order_date) AS delivery_date,
                             {_GENDER} AS customer_gender, {_FILLS}) FROM valid),
clean AS (
  SELECT order_id, order_date, customer_id, product_id, CAST(trunc(quantity) AS INTEGER) AS quantity,
         round_even(unit_price * 100, 0) / 100 AS unit_price,
         round_even(total_amount * 100, 0) / 100 AS total_amount,
         round_even(discount * 100, 0) / 100 AS discount,
         payment_method, order_status, customer_name, customer_gender, customer_age, country, city,
         customer_email, product_name, category, subcategory, product_brand, shipping_address,
         delivery_date, source_file, received_at,
         round_even(quantity * unit_price * 100, 0) / 100 AS total_revenue,
         CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
         strftime(order_date, '%Y-%m') AS order_year_month
  FROM normal)
"""

# The clean order lines: every cleaning step in its fixed order (28 columns).
CLEAN_LINES_SQL = f"WITH {_STEPS} SELECT * FROM clean"

# Row counts after each filtering step.
CLEANING_FUNNEL_SQL = f"""WITH {_STEPS}
SELECT 1 AS step, 'read' AS step_name, (SELECT count(*) FROM typed) AS rows
UNION ALL SELECT 2, 'drop_missing_keys', (SELECT count(*) FROM keyed)
UNION ALL SELECT 3, 'filter_positive_quantity', (SELECT count(*) FROM positive)
UNION ALL SELECT 4, 'filter_nonnegative_price', (SELECT count(*) FROM nonneg)
UNION ALL SELECT 5, 'drop_invalid_order_date', (SELECT count(*) FROM valid)
"""

# The two imputation medians.
CLEANING_MEDIANS_SQL = f"""WITH {_STEPS}
SELECT (SELECT m FROM price_median) AS price_median, (SELECT m FROM age_median) AS age_median
"""

_CLEAN_DATED = (
    f"WITH {_STEPS}, dated_clean AS (SELECT * REPLACE (CAST(order_date AS DATE) AS order_date, "
    "CAST(delivery_date AS DATE) AS delivery_date) FROM clean)"
)

# Distinct product attribute rows of the clean lines.
DIM_PRODUCTS_SQL = (
    f"{_CLEAN_DATED} SELECT DISTINCT product_id, product_name, category, subcategory, product_brand FROM dated_clean"
)

# Distinct customer attribute rows of the clean lines.
DIM_CUSTOMERS_SQL = (
    f"{_CLEAN_DATED} SELECT DISTINCT customer_id, customer_name, customer_gender, customer_age, country, city, "
    "customer_email FROM dated_clean"
)

# One row per order date with calendar parts (ISO week, calendar year).
DIM_DATE_SQL = f"""{_CLEAN_DATED}
SELECT DISTINCT order_date AS date_key, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day,
       CAST(weekofyear(order_date) AS INTEGER) AS week_of_year, CAST(quarter(order_date) AS INTEGER) AS quarter
FROM dated_clean
"""

_FACT_SELECT = (
    "SELECT order_id, customer_id, product_id, order_date AS date_key, quantity, unit_price, total_amount, "
    "discount, total_revenue, payment_method, order_status, order_year, order_month FROM dated_clean"
)

# One fact row per clean line.
FACT_SALES_SQL = f"{_CLEAN_DATED} {_FACT_SELECT}"

# Headline figures of the fact built from the raw export.
RAW_KPIS_SQL = f"""{_CLEAN_DATED}, fact AS ({_FACT_SELECT})
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(38,2))) AS DOUBLE), 0.0) AS total_revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_sales,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(sum(CAST(total_amount AS DECIMAL(38,2))) AS DOUBLE) / count(*) END AS average_order_value
FROM fact
"""

# Top ten products of the fact and product dimension built from the raw export.
RAW_TOP_PRODUCTS_SQL = f"""{_CLEAN_DATED}, fact AS ({_FACT_SELECT}),
dim AS (SELECT DISTINCT product_id, product_name, category, subcategory, product_brand FROM dated_clean),
g AS (
  SELECT f.product_id, d.product_name, d.category,
         CAST(sum(CAST(f.total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count
  FROM fact f JOIN dim d ON f.product_id = d.product_id
  GROUP BY f.product_id, d.product_name, d.category)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id NULLS FIRST, product_name NULLS FIRST,
                                category NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 10
"""

# One row per product ID with the attributes of its latest line.
DIM_PRODUCTS_UNIQUE_SQL = f"""{_CLEAN_DATED}
SELECT product_id, product_name, category, subcategory, product_brand FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC, product_name DESC,
                               category DESC, subcategory DESC, product_brand DESC) AS rn
  FROM dated_clean) WHERE rn = 1
"""

# One row per customer ID with the attributes of its latest line.
DIM_CUSTOMERS_UNIQUE_SQL = f"""{_CLEAN_DATED}
SELECT customer_id, customer_name, customer_gender, customer_age, country, city, customer_email FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, customer_name DESC,
                               customer_gender DESC, customer_age DESC, country DESC, city DESC,
                               customer_email DESC) AS rn
  FROM dated_clean) WHERE rn = 1
"""

# Raw lines the cleaning drops, with the first rule each one failed.
REJECTED_LINES_SQL = f"""WITH {_STEPS},
classified AS (
  SELECT r.*,
    CASE WHEN t_oid IS NULL OR t_pid IS NULL THEN 'missing_key'
         WHEN NOT coalesce(t_qty > 0, false) THEN 'quantity_not_positive'
         WHEN NOT coalesce(coalesce(t_price, (SELECT m FROM price_median)) >= 0, false) THEN 'price_negative'
         WHEN {_parse_date(_tok('r.order_date'))} IS NULL THEN 'order_date_invalid'
    END AS reason
  FROM (SELECT *, {_tok('order_id')} AS t_oid, {_tok('product_id')} AS t_pid,
               {_num(_tok('quantity'))} AS t_qty, {_num(_tok('unit_price'))} AS t_price
        FROM order_lines_raw) r)
SELECT {', '.join(EXPORT_COLUMNS)}, source_file, received_at, reason FROM classified WHERE reason IS NOT NULL
"""

# Date texts the parser cannot read, per column, with their line counts.
UNPARSED_DATES_SQL = f"""WITH typed AS ({TYPED_LINES_SQL})
SELECT 'order_date' AS column_name, order_date AS value, CAST(count(*) AS BIGINT) AS lines
FROM typed WHERE order_date IS NOT NULL AND {_parse_date('order_date')} IS NULL GROUP BY order_date
UNION ALL
SELECT 'delivery_date', delivery_date, count(*)
FROM typed WHERE delivery_date IS NOT NULL AND {_parse_date('delivery_date')} IS NULL GROUP BY delivery_date
"""

# Lines that arrived more than two days after their order date, per UTC arrival day.
LATE_LINE_AUDIT_SQL = f"""WITH typed AS ({TYPED_LINES_SQL}),
keyed AS (SELECT *, {_parse_date('order_date')} AS od,
                 CAST(timezone('UTC', received_at) AS TIMESTAMP) AS rw
          FROM typed WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT CAST(rw AS DATE) AS received_day, CAST(count(*) AS BIGINT) AS late_lines,
       CAST(min(od) AS DATE) AS oldest_order_date
FROM keyed WHERE od IS NOT NULL AND rw > od + INTERVAL 2 DAY
GROUP BY CAST(rw AS DATE)
"""

# Clean lines with order and delivery dates reduced to calendar dates.
CAST_DATES_SQL = f"{_CLEAN_DATED} SELECT * FROM dated_clean"

# Lines, distinct orders and units per readable order date of the typed lines that have keys and
# a positive quantity.
STREAM_DAILY_QUANTITY_SQL = f"""WITH typed AS ({TYPED_LINES_SQL}),
kept AS (SELECT order_id, CAST({_parse_date('order_date')} AS DATE) AS order_date, quantity
         FROM typed WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0)
SELECT order_date, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(CAST(trunc(quantity) AS BIGINT)) AS BIGINT) AS quantity
FROM kept WHERE order_date IS NOT NULL GROUP BY order_date
"""

# Spellings of each label per case- and space-insensitive key, with line counts.
LABEL_VARIANTS_SQL = f"""WITH typed AS ({TYPED_LINES_SQL}),
texts AS (
  SELECT 'payment_method' AS column_name, payment_method AS variant FROM typed WHERE payment_method IS NOT NULL
  UNION ALL SELECT 'order_status', order_status FROM typed WHERE order_status IS NOT NULL
  UNION ALL SELECT 'customer_gender', customer_gender FROM typed WHERE customer_gender IS NOT NULL
  UNION ALL SELECT 'category', category FROM typed WHERE category IS NOT NULL),
per_text AS (SELECT column_name, lower({_strip('variant')}) AS label_key, variant, CAST(count(*) AS BIGINT) AS lines
             FROM texts GROUP BY column_name, variant)
SELECT *, CAST(count(*) OVER (PARTITION BY column_name, label_key) AS BIGINT) AS variants FROM per_text
"""

# Days from order to delivery per status and month, before missing delivery dates are filled.
DELIVERY_LEAD_TIME_SQL = f"""WITH {_STEPS},
leads AS (SELECT coalesce(nullif({_strip('order_status')}, ''), 'Unknown') AS order_status,
                 strftime(order_date, '%Y-%m') AS order_year_month,
                 date_diff('day', CAST(order_date AS DATE), CAST(delivery_date AS DATE)) AS days
          FROM valid)
SELECT order_status, order_year_month, count(*) FILTER (days >= 0) AS measured_lines,
       avg(days) FILTER (days >= 0) AS average_days, CAST(max(days) FILTER (days >= 0) AS INTEGER) AS max_days,
       count(*) FILTER (days < 0) AS negative_lines, count(*) FILTER (days IS NULL) AS undated_lines
FROM leads GROUP BY order_status, order_year_month
"""

# Versions of each customer's attributes: the picked row of each order date, numbered anew at every change.
DIM_CUSTOMERS_HISTORY_SQL = f"""{_CLEAN_DATED},
picked AS (
  SELECT * FROM dated_clean QUALIFY row_number() OVER (
    PARTITION BY customer_id, order_date ORDER BY customer_name DESC, customer_gender DESC, customer_age DESC,
    country DESC, city DESC, customer_email DESC) = 1),
held AS (SELECT *, row(customer_name, customer_gender, customer_age, country, city, customer_email) AS attributes FROM picked),
changes AS (SELECT *, attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY order_date) AS changed FROM held),
numbered AS (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY customer_id ORDER BY order_date) AS version FROM changes),
versions AS (
  SELECT customer_id, any_value(attributes) AS a, min(order_date) AS valid_from, version FROM numbered GROUP BY customer_id, version)
SELECT customer_id, a[1] AS customer_name, a[2] AS customer_gender, a[3] AS customer_age, a[4] AS country, a[5] AS city,
       a[6] AS customer_email, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) - 1 AS DATE) AS valid_to,
       lead(version) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM versions
"""

# Keys of the stored fact and of the fact built from the raw export that don't agree.
FACT_RECONCILIATION_SQL = f"""{_CLEAN_DATED}, fact AS ({_FACT_SELECT}),
stored AS (SELECT order_id, product_id, count(*) AS n, sum(quantity) AS q, sum(CAST(total_revenue AS DECIMAL(38,2))) AS r
           FROM wh_fact_sales GROUP BY order_id, product_id),
export AS (SELECT order_id, product_id, count(*) AS n, sum(quantity) AS q, sum(CAST(total_revenue AS DECIMAL(38,2))) AS r
           FROM fact GROUP BY order_id, product_id)
SELECT order_id, product_id,
       CASE WHEN s.n IS NULL THEN 'missing_in_warehouse' WHEN e.n IS NULL THEN 'missing_in_export' ELSE 'different' END AS finding,
       coalesce(s.n, 0) AS stored_lines, CAST(coalesce(s.q, 0) AS BIGINT) AS stored_quantity, CAST(coalesce(s.r, 0) AS DOUBLE) AS stored_revenue,
       coalesce(e.n, 0) AS export_lines, CAST(coalesce(e.q, 0) AS BIGINT) AS export_quantity, CAST(coalesce(e.r, 0) AS DOUBLE) AS export_revenue
FROM stored s FULL JOIN export e USING (order_id, product_id)
WHERE (s.n, s.q, s.r) IS DISTINCT FROM (e.n, e.q, e.r)
"""
