-- Staged orders and lines, the line fact L and the order fact F: {order_facts} in other files.
WITH stg_orders AS (
    SELECT OrderID AS order_id, CustomerID AS customer_id, LocationID AS store_location_id,
           PromoID AS promo_id,
           CAST(coalesce(try_strptime(OrderDate, '%m/%d/%Y'), try_strptime(OrderDate, '%Y-%m-%d')) AS DATE) AS order_date,
           OrderTime AS order_time, lower(PaymentType) AS payment_type_lower,
           CASE WHEN CAST(TotalAmount AS DECIMAL(18,2)) < 0 THEN CAST(0 AS DECIMAL(18,2))
                ELSE CAST(TotalAmount AS DECIMAL(18,2)) END AS total_amount
    FROM shop_orders),
stg_lines AS (
    SELECT OrderID AS order_id, OrderItemID AS order_item_id, MenuItemID AS menu_item_id,
           CAST(Quantity AS DECIMAL(18,2)) AS quantity, CAST(PriceEach AS DECIMAL(18,2)) AS price_each,
           CAST(LineTotal AS DECIMAL(18,2)) AS line_total
    FROM order_lines),
L AS (
    SELECT order_item_id, order_id, menu_item_id, quantity, price_each, line_total
    FROM stg_lines WHERE menu_item_id IN (SELECT MenuItemID FROM menu)),
F AS (
    SELECT o.order_id, o.customer_id, o.store_location_id, o.promo_id, o.order_date, o.order_time,
           o.payment_type_lower, o.total_amount, c.n AS total_items_in_basket
    FROM stg_orders o
    LEFT JOIN (SELECT order_id, count(*) AS n FROM L GROUP BY order_id) c ON c.order_id = o.order_id
    WHERE o.order_id IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL
                         GROUP BY order_id HAVING count(*) = 1))
