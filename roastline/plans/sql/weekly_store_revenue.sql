-- Orders, revenue and distinct buyers per store and ISO week of the order fact.
WITH stg_orders AS (
    SELECT OrderID AS order_id, CustomerID AS customer_id, LocationID AS store_location_id,
           PromoID AS promo_id,
           CAST(coalesce(try_strptime(OrderDate, '%m/%d/%Y'), try_strptime(OrderDate, '%Y-%m-%d')) AS DATE) AS order_date,
           OrderTime AS order_time, lower(PaymentType) AS payment_type_lower,
           CASE WHEN CAST(TotalAmount AS DECIMAL(18,2)) < 0 THEN CAST(0 AS DECIMAL(18,2))
                ELSE CAST(TotalAmount AS DECIMAL(18,2)) END AS total_amount
    FROM shop_orders),
F AS (
    SELECT * FROM stg_orders
    WHERE order_id IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL
                       GROUP BY order_id HAVING count(*) = 1))
SELECT store_location_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       isoyear(order_date) AS iso_year, week(order_date) AS iso_week,
       count(*) AS orders, sum(total_amount) AS revenue, count(DISTINCT customer_id) AS buyers
FROM F WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3, 4
