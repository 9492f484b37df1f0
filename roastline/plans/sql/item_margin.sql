-- Units, revenue, cost and margin per menu item and month of the order.
{order_facts},
sold AS (
    SELECT l.menu_item_id, strftime(o.order_date, '%Y-%m') AS month,
           sum(abs(l.quantity)) AS units, sum(l.line_total) AS revenue
    FROM L l JOIN F o ON o.order_id = l.order_id GROUP BY 1, 2),
priced AS (
    SELECT s.*, m.ItemName AS item_name, m.Category AS category,
           s.units * CAST(m.Cost AS DECIMAL(18,2)) AS cost
    FROM sold s LEFT JOIN menu m ON m.MenuItemID = s.menu_item_id)
SELECT menu_item_id, month, item_name, category, units, revenue, cost, revenue - cost AS margin,
       CAST(revenue - cost AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS margin_rate
FROM priced
