-- Raw orders and lines that cleaning drops, repairs or leaves without an order.
{order_facts},
tills AS (
    SELECT OrderID AS order_id, CAST(TotalAmount AS DECIMAL(18,2)) AS amount, TotalAmount < 0 AS negative,
           coalesce(try_strptime(OrderDate, '%m/%d/%Y'), try_strptime(OrderDate, '%Y-%m-%d')) IS NULL AS undated,
           count(*) OVER (PARTITION BY OrderID) AS copies
    FROM shop_orders),
found AS (
    SELECT 'shop_orders' AS source, order_id, NULL AS order_item_id, 'repeated_order_id' AS reason, amount
    FROM tills WHERE copies > 1
    UNION ALL SELECT 'shop_orders', order_id, NULL, 'unreadable_date', amount FROM tills WHERE undated
    UNION ALL SELECT 'shop_orders', order_id, NULL, 'negative_total', amount FROM tills WHERE negative
    UNION ALL SELECT 'order_lines', order_id, order_item_id, 'unknown_item', line_total
    FROM stg_lines WHERE menu_item_id NOT IN (SELECT MenuItemID FROM menu)
    UNION ALL SELECT 'order_lines', order_id, order_item_id, 'order_not_in_fact', line_total
    FROM stg_lines WHERE order_id NOT IN (SELECT order_id FROM F))
SELECT source, order_id, order_item_id, reason, count(*) AS raw_rows,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM found GROUP BY ALL
