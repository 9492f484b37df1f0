-- Later orders of customers by item in their first order.
{order_facts},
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
FUT AS (
    SELECT fo.customer_id, count(f.order_id) AS future FROM FIRST fo
    LEFT JOIN F f ON f.customer_id = fo.customer_id AND f.order_date > fo.first_date GROUP BY 1),
ST AS (
    SELECT l.menu_item_id, m.item_name, m.category, fo.customer_id, fu.future
    FROM FIRST fo JOIN L l ON l.order_id = fo.first_order_id JOIN M m ON m.menu_item_id = l.menu_item_id
    JOIN FUT fu ON fu.customer_id = fo.customer_id)
SELECT menu_item_id, item_name, category, count(DISTINCT customer_id) AS starters,
       avg(CASE WHEN future >= 1 THEN future END) AS avg_future_orders
FROM ST GROUP BY 1, 2, 3 HAVING count(DISTINCT customer_id) >= 5
