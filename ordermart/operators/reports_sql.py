"""Expected-result SQL (DuckDB dialect) for the reports, used by the tests as an independent check.

Each constant runs over views named like the stored tables (``wh_fact_sales``, ``wh_dim_products``,
``wh_dim_customers``, ``wh_dim_date``) and states what the matching report returns, written the
plain join-then-group way rather than the way the Spark plan computes it.
"""

# Headline figures: line count, exact sum of the exported amount, units, mean amount per line.
KPIS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(38,2))) AS DOUBLE), 0.0) AS total_revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_sales,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(sum(CAST(total_amount AS DECIMAL(38,2))) AS DOUBLE) / count(*) END AS average_order_value
FROM wh_fact_sales
"""

# Daily gross revenue, distinct orders and units per order date.
SALES_BY_DAY_SQL = """
SELECT strftime(date_key, '%Y-%m-%d') AS date,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM wh_fact_sales
GROUP BY date_key
ORDER BY date_key
"""

# Monthly gross revenue, distinct orders and units per stored order year and month.
SALES_BY_MONTH_SQL = """
SELECT order_year, order_month,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM wh_fact_sales
GROUP BY order_year, order_month
"""

# Products ranked by gross revenue over the fact joined to every product row of its ID.
TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id ASC NULLS FIRST,
                                product_name ASC NULLS FIRST, category ASC NULLS FIRST) AS INTEGER) AS rank,
       product_id, product_name, category, total_revenue, total_quantity, order_count
FROM (
  SELECT f.product_id, p.product_name, p.category,
         CAST(sum(CAST(f.total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count
  FROM wh_fact_sales f JOIN wh_dim_products p ON f.product_id = p.product_id
  GROUP BY f.product_id, p.product_name, p.category
)
ORDER BY rank
LIMIT 10
"""

# Customers ranked by gross revenue over the fact joined to every customer row of its ID.
TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id ASC NULLS FIRST,
                                customer_name ASC NULLS FIRST, country ASC NULLS FIRST,
                                city ASC NULLS FIRST) AS INTEGER) AS rank,
       customer_id, customer_name, country, city, total_revenue, order_count, total_quantity
FROM (
  SELECT f.customer_id, c.customer_name, c.country, c.city,
         CAST(sum(CAST(f.total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
         CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity
  FROM wh_fact_sales f JOIN wh_dim_customers c ON f.customer_id = c.customer_id
  GROUP BY f.customer_id, c.customer_name, c.country, c.city
)
ORDER BY rank
LIMIT 10
"""

# Every fact row paired with every product row of its ID.
JOIN_SALES_PRODUCTS_SQL = """
SELECT f.order_id, f.customer_id, f.product_id, f.date_key, f.quantity, f.unit_price, f.total_amount,
       f.discount, f.total_revenue, f.payment_method, f.order_status, f.order_year, f.order_month,
       p.product_name, p.category, p.subcategory, p.product_brand
FROM wh_fact_sales f JOIN wh_dim_products p ON f.product_id = p.product_id
"""

# Every fact row paired with every customer row of its ID.
JOIN_SALES_CUSTOMERS_SQL = """
SELECT f.order_id, f.customer_id, f.product_id, f.date_key, f.quantity, f.unit_price, f.total_amount,
       f.discount, f.total_revenue, f.payment_method, f.order_status, f.order_year, f.order_month,
       c.customer_name, c.customer_gender, c.customer_age, c.country, c.city, c.customer_email
FROM wh_fact_sales f JOIN wh_dim_customers c ON f.customer_id = c.customer_id
"""

# Fact key values without a dimension row, with their rows and revenue.
ORPHAN_SALES_SQL = """
SELECT 'products' AS dimension, product_id AS key_value, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue
FROM wh_fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM wh_dim_products p WHERE p.product_id = f.product_id)
GROUP BY product_id
UNION ALL
SELECT 'customers', customer_id, CAST(count(*) AS BIGINT),
       CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE)
FROM wh_fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM wh_dim_customers c WHERE c.customer_id = f.customer_id)
GROUP BY customer_id
"""

# Display labels of the ranked products and customers, with an em dash for empty values.
REPORT_LABELS_SQL = f"""
WITH tp AS ({TOP_PRODUCTS_SQL}), tc AS ({TOP_CUSTOMERS_SQL})
SELECT 'top_products' AS report, rank,
       coalesce(nullif(product_name, ''), '—') AS name_label,
       coalesce(nullif(category, ''), '—') AS detail_label
FROM tp
UNION ALL
SELECT 'top_customers', rank,
       coalesce(nullif(customer_name, ''), '—'),
       coalesce(nullif(concat_ws(', ', nullif(city, ''), nullif(country, '')), ''), '—')
FROM tc
"""

# Key values held by more than one row or with a null part, per stored table.
CHECK_PRIMARY_KEYS_SQL = """
SELECT 'wh_dim_products' AS table_name, product_id AS key_1, CAST(NULL AS VARCHAR) AS key_2,
       CAST(count(*) AS BIGINT) AS rows
FROM wh_dim_products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'wh_dim_customers', customer_id, NULL, count(*)
FROM wh_dim_customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'wh_dim_date', strftime(date_key, '%Y-%m-%d'), NULL, count(*)
FROM wh_dim_date GROUP BY date_key HAVING count(*) > 1 OR date_key IS NULL
UNION ALL
SELECT 'wh_fact_sales', order_id, product_id, count(*)
FROM wh_fact_sales GROUP BY order_id, product_id
HAVING count(*) > 1 OR order_id IS NULL OR product_id IS NULL
"""

# Monthly sales per product category over the fact joined to every product row of its ID.
SALES_BY_CATEGORY_SQL = """
SELECT f.order_year, f.order_month, p.category,
       CAST(sum(CAST(f.total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
       count(DISTINCT f.order_id) AS total_orders,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM wh_fact_sales f JOIN wh_dim_products p ON f.product_id = p.product_id
GROUP BY f.order_year, f.order_month, p.category
"""

# Each sale with its product's price on the last earlier day of sale.
SALES_PRICE_CHANGES_SQL = """
WITH days AS (SELECT product_id, date_key, max(unit_price) AS price FROM wh_fact_sales GROUP BY ALL)
SELECT f.order_id, f.product_id, f.date_key, f.unit_price, d.date_key AS previous_date,
       d.price AS previous_price, CAST(f.unit_price - d.price AS DECIMAL(13,2)) AS price_change
FROM wh_fact_sales f ASOF LEFT JOIN days d ON f.product_id = d.product_id AND f.date_key > d.date_key
"""

# First and last order, number of orders and revenue of each customer.
CUSTOMER_LIFETIME_SQL = """
SELECT customer_id, min(date_key) AS first_order_date, max(date_key) AS last_order_date,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue
FROM wh_fact_sales GROUP BY customer_id
"""

# Customers by the month of their first order, and how many of them ordered in each later month.
CUSTOMER_COHORTS_SQL = """
WITH firsts AS (SELECT customer_id, date_trunc('month', min(date_key)) AS cohort FROM wh_fact_sales GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', cohort, f.date_key) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size,
       count(DISTINCT f.customer_id) AS active_customers,
       count(DISTINCT f.customer_id) / any_value(cohort_size) AS retention,
       CAST(sum(CAST(f.total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue
FROM wh_fact_sales f JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, date_diff('month', cohort, f.date_key)
"""

# Pairs of products in one order; lift compares their orders with those expected by chance.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH holds AS (SELECT DISTINCT order_id, product_id FROM wh_fact_sales),
single AS (SELECT product_id, count(*) AS n FROM holds GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM wh_fact_sales)
         / (any_value(x.n) * any_value(y.n)) AS lift
FROM holds a JOIN holds b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""

# Gaps of more than 90 days between a customer's sale dates, or from the last one to the latest of all sales.
LAPSED_CUSTOMERS_SQL = """
WITH dates AS (SELECT DISTINCT customer_id, date_key FROM wh_fact_sales WHERE customer_id IS NOT NULL),
gaps AS (SELECT customer_id, date_key AS last_order_date,
                (SELECT min(n.date_key) FROM dates n WHERE n.customer_id = d.customer_id AND n.date_key > d.date_key) AS returned_on
         FROM dates d)
SELECT customer_id, last_order_date, returned_on,
       CAST(coalesce(returned_on, (SELECT max(date_key) FROM wh_fact_sales)) - last_order_date AS INTEGER) AS days_away
FROM gaps WHERE coalesce(returned_on, (SELECT max(date_key) FROM wh_fact_sales)) - last_order_date > 90
"""
