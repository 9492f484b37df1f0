-- Lines whose item is on the menu.
WITH stg_lines AS (
    SELECT OrderID AS order_id, OrderItemID AS order_item_id, MenuItemID AS menu_item_id,
           CAST(Quantity AS DECIMAL(18,2)) AS quantity, CAST(PriceEach AS DECIMAL(18,2)) AS price_each,
           CAST(LineTotal AS DECIMAL(18,2)) AS line_total
    FROM order_lines),
L AS (
    SELECT order_item_id, order_id, menu_item_id, quantity, price_each, line_total
    FROM stg_lines WHERE menu_item_id IN (SELECT MenuItemID FROM menu))
SELECT * FROM L
