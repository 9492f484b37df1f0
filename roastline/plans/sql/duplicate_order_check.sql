-- Order IDs held by more than one staged row.
WITH stg_orders AS (
    SELECT OrderID AS order_id, CustomerID AS customer_id, LocationID AS store_location_id,
           PromoID AS promo_id,
           CAST(coalesce(try_strptime(OrderDate, '%m/%d/%Y'), try_strptime(OrderDate, '%Y-%m-%d')) AS DATE) AS order_date,
           OrderTime AS order_time, lower(PaymentType) AS payment_type_lower,
           CASE WHEN CAST(TotalAmount AS DECIMAL(18,2)) < 0 THEN CAST(0 AS DECIMAL(18,2))
                ELSE CAST(TotalAmount AS DECIMAL(18,2)) END AS total_amount
    FROM shop_orders)
SELECT order_id, count(*) AS row_count FROM stg_orders GROUP BY order_id HAVING count(*) > 1
