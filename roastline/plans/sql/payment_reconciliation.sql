-- Orders (earliest row per ID) whose approved settlement is missing or differs from
-- the till total, and payments whose order is unknown.
WITH stg_orders AS (
    SELECT OrderID AS order_id, CustomerID AS customer_id, LocationID AS store_location_id,
           PromoID AS promo_id,
           CAST(coalesce(try_strptime(OrderDate, '%m/%d/%Y'), try_strptime(OrderDate, '%Y-%m-%d')) AS DATE) AS order_date,
           OrderTime AS order_time, lower(PaymentType) AS payment_type_lower,
           CASE WHEN CAST(TotalAmount AS DECIMAL(18,2)) < 0 THEN CAST(0 AS DECIMAL(18,2))
                ELSE CAST(TotalAmount AS DECIMAL(18,2)) END AS total_amount
    FROM shop_orders),
O AS (
    SELECT order_id, store_location_id, order_date, total_amount FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_time NULLS LAST,
            order_date NULLS LAST, total_amount NULLS LAST, payment_type_lower NULLS LAST,
            customer_id NULLS LAST, store_location_id NULLS LAST, promo_id NULLS LAST) AS rn
        FROM stg_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
P AS (
    SELECT OrderID AS order_id, count(*) AS payment_attempts,
           count(*) FILTER (WHERE lower(trim(Status)) = 'approved') AS approved_payments,
           sum(CASE WHEN lower(trim(Status)) = 'approved' THEN CAST(Amount AS DECIMAL(18,2)) END)
               AS approved_amount
    FROM payments WHERE OrderID IS NOT NULL GROUP BY OrderID),
J AS (
    SELECT coalesce(O.order_id, P.order_id) AS order_id, O.store_location_id, O.order_date,
           O.total_amount, coalesce(P.payment_attempts, 0) AS payment_attempts,
           coalesce(P.approved_payments, 0) AS approved_payments, P.approved_amount,
           CASE WHEN O.order_id IS NULL THEN 'payment_without_order'
                WHEN coalesce(P.approved_payments, 0) = 0 THEN 'no_approved_payment'
                WHEN P.approved_amount IS DISTINCT FROM O.total_amount THEN 'amount_mismatch'
           END AS issue
    FROM O FULL OUTER JOIN P ON O.order_id = P.order_id)
SELECT * FROM J WHERE issue IS NOT NULL
