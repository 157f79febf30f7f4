"""Reference SQL (DuckDB dialect) for the curated tables.

``CURATED_TABLES_SQL`` is a ``WITH`` prelude that states the curated-table
rules of ``curated.py`` independently, over views named like the raw tables.
Report-level reference queries append their own ``SELECT`` to it; tests run
both and compare the rows with the Spark jobs. The session time zone must be
UTC.
"""

CURATED_TABLES_SQL = """
WITH
categories AS (
  SELECT product_category_name, arg_min(product_category_name_english, src_line) AS product_category_name_english
  FROM category_names GROUP BY product_category_name
),
products AS (
  SELECT product_id,
         'SKU-' || upper(substr(product_id, 1, 8)) AS sku,
         TRUE AS is_active,
         coalesce(TRY_CAST(trunc(product_weight_g) AS INTEGER), 0) AS weight_g,
         [coalesce(TRY_CAST(trunc(product_length_cm) AS INTEGER), 0),
          coalesce(TRY_CAST(trunc(product_width_cm) AS INTEGER), 0),
          coalesce(TRY_CAST(trunc(product_height_cm) AS INTEGER), 0)] AS dimensions_cm,
         product_category_name
  FROM shop_products
),
customers AS (
  SELECT * FROM shop_customers
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
    AND customer_city IS NOT NULL AND customer_state IS NOT NULL
    AND length(customer_id) <= 50 AND length(customer_unique_id) <= 50
    AND length(customer_city) <= 100 AND length(customer_state) <= 10
),
sellers AS (
  SELECT * FROM shop_sellers
  WHERE seller_id IS NOT NULL AND seller_zip_code_prefix IS NOT NULL AND seller_city IS NOT NULL
    AND seller_state IS NOT NULL
    AND length(seller_id) <= 50 AND length(seller_city) <= 100 AND length(seller_state) <= 10
),
geolocation AS (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
  FROM (
    SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY src_line) AS rn
    FROM zip_geo
    WHERE coalesce(length(geolocation_city) <= 100, TRUE) AND coalesce(length(geolocation_state) <= 10, TRUE)
  ) WHERE rn = 1
),
header_rows AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS key_rows FROM (SELECT DISTINCT * FROM order_headers)
),
orders AS (
  SELECT order_id, customer_id, order_status,
         order_purchase_timestamp AS purchase_timestamp,
         order_approved_at AS approved_at,
         order_delivered_carrier_date AS delivered_carrier_date,
         order_delivered_customer_date AS delivered_customer_date,
         order_estimated_delivery_date AS estimated_delivery_date,
         CASE WHEN order_purchase_timestamp < TIMESTAMPTZ '2017-01-01 00:00:00+00' THEN '2016'
              WHEN order_purchase_timestamp < TIMESTAMPTZ '2017-07-01 00:00:00+00' THEN '2017_p1'
              WHEN order_purchase_timestamp < TIMESTAMPTZ '2018-01-01 00:00:00+00' THEN '2017_p2'
              ELSE '2018' END AS order_period
  FROM header_rows
  WHERE key_rows = 1
    AND order_purchase_timestamp >= TIMESTAMPTZ '2016-01-01 00:00:00+00'
    AND order_purchase_timestamp < TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
),
line_rows AS (
  SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS key_rows
  FROM (SELECT DISTINCT * FROM order_lines)
),
order_items AS (
  SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date,
         l.price, l.freight_value, o.purchase_timestamp
  FROM line_rows l JOIN orders o ON o.order_id = l.order_id
  WHERE l.key_rows = 1
    AND (l.product_id IS NULL OR l.product_id IN (SELECT product_id FROM products))
    AND (l.seller_id IS NULL OR l.seller_id IN (SELECT seller_id FROM sellers))
    AND coalesce(l.price >= 0, TRUE) AND coalesce(l.freight_value >= 0, TRUE)
),
payment_rows AS (
  SELECT *, count(*) OVER (PARTITION BY order_id, payment_sequential) AS key_rows
  FROM (SELECT DISTINCT * FROM order_payments)
),
payments AS (
  SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
         json_object('status', 'approved', 'processor', 'default_gateway',
                     'meta', json_object('installments_selected', p.payment_installments,
                                         'fallback_payment', p.payment_type))::VARCHAR AS gateway_response,
         o.purchase_timestamp
  FROM payment_rows p JOIN orders o ON o.order_id = p.order_id
  WHERE p.key_rows = 1 AND p.payment_type IS NOT NULL
    AND coalesce(p.payment_installments >= 0, TRUE) AND coalesce(p.payment_value >= 0, TRUE)
),
promotions_curated AS (
  SELECT promotion_id, product_id, discount_rate, starts_at, ends_at
  FROM promotions
  WHERE coalesce(discount_rate > 0 AND discount_rate <= 1, TRUE)
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
    AND coalesce(ends_at >= starts_at, TRUE)
),
review_documents AS (
  SELECT r.order_id AS order_id_pg, l.product_id AS product_id_pg, h.customer_id AS customer_id_pg,
         r.review_score AS score, r.review_creation_date AS creation_date
  FROM (SELECT DISTINCT * FROM order_reviews) r
  JOIN (SELECT DISTINCT * FROM order_headers) h ON h.order_id = r.order_id
  JOIN (SELECT DISTINCT * FROM order_lines) l ON l.order_id = r.order_id
),
product_documents AS (
  SELECT product_id AS product_id_pg, coalesce(product_category_name, 'Sin Categoria') AS name
  FROM shop_products
)
"""
