-- Staged order lines, every row kept.
WITH stg_lines AS (
    SELECT OrderID AS order_id, OrderItemID AS order_item_id, MenuItemID AS menu_item_id,
           CAST(Quantity AS DECIMAL(18,2)) AS quantity, CAST(PriceEach AS DECIMAL(18,2)) AS price_each,
           CAST(LineTotal AS DECIMAL(18,2)) AS line_total
    FROM order_lines)
SELECT * FROM stg_lines
