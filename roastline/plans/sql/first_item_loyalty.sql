-- Loyal starters per first-order item.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers),
M AS (
    SELECT MenuItemID AS menu_item_id, ItemName AS item_name, Category AS category,
           CAST(Price AS DECIMAL(18,2)) AS price, CAST(Cost AS DECIMAL(18,2)) AS cost,
           CASE WHEN Available = 1 THEN true WHEN Available = 0 THEN false END AS is_available
    FROM menu),
FIRST AS (
    SELECT customer_id, order_id AS first_order_id, order_date AS first_date FROM (
        SELECT customer_id, order_id, order_date,
               row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id) AS rn
        FROM F WHERE customer_id IS NOT NULL) WHERE rn = 1),
LY AS (
    SELECT fo.customer_id FROM FIRST fo JOIN K0 k ON k.customer_id = fo.customer_id
    WHERE k.segment_id = 3 AND date_diff('day', k.join_date, fo.first_date) <= 60)
SELECT l.menu_item_id, m.item_name, m.category, count(DISTINCT fo.customer_id) AS starters,
       count(ly.customer_id) AS loyal_starters, count(ly.customer_id) / count(DISTINCT fo.customer_id) AS loyal_rate
FROM FIRST fo JOIN L l ON l.order_id = fo.first_order_id JOIN M m ON m.menu_item_id = l.menu_item_id
LEFT JOIN LY ly ON ly.customer_id = fo.customer_id
GROUP BY 1, 2, 3 HAVING count(DISTINCT fo.customer_id) >= 5
