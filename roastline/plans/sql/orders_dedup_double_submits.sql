-- Earliest rows without double submits.
WITH stg_orders AS (
    SELECT OrderID AS order_id, CustomerID AS customer_id, LocationID AS store_location_id,
           PromoID AS promo_id,
           CAST(coalesce(try_strptime(OrderDate, '%m/%d/%Y'), try_strptime(OrderDate, '%Y-%m-%d')) AS DATE) AS order_date,
           OrderTime AS order_time, lower(PaymentType) AS payment_type_lower,
           CASE WHEN CAST(TotalAmount AS DECIMAL(18,2)) < 0 THEN CAST(0 AS DECIMAL(18,2))
                ELSE CAST(TotalAmount AS DECIMAL(18,2)) END AS total_amount
    FROM shop_orders),
E AS (
    SELECT order_id, customer_id, store_location_id, promo_id, order_date, order_time,
           payment_type_lower, total_amount FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_time NULLS LAST,
            order_date NULLS LAST, total_amount NULLS LAST, payment_type_lower NULLS LAST,
        customer_id NULLS LAST, store_location_id NULLS LAST, promo_id NULLS LAST) AS rn
        FROM stg_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
T AS (SELECT *, CAST(try_strptime(order_time, '%H:%M:%S') AS TIME) AS t FROM E),
P AS (SELECT *, lag(t) OVER (PARTITION BY customer_id, store_location_id, promo_id, order_date,
                                 payment_type_lower, total_amount ORDER BY t, order_id) AS prev
      FROM T WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND t IS NOT NULL)
SELECT order_id, customer_id, store_location_id, promo_id, order_date, order_time, payment_type_lower, total_amount
FROM P WHERE prev IS NULL OR date_diff('second', prev, t) > 5
UNION ALL
SELECT order_id, customer_id, store_location_id, promo_id, order_date, order_time, payment_type_lower, total_amount
FROM T WHERE customer_id IS NULL OR order_date IS NULL OR t IS NULL
