-- Value of customers by first-order categories.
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
FB AS (SELECT * FROM F WHERE customer_id IN (SELECT customer_id FROM K0)),
FO AS (SELECT customer_id, min(order_id) AS order_id FROM FB GROUP BY 1),
CR AS (SELECT fo.customer_id, m.category FROM FO fo JOIN L l ON l.order_id = fo.order_id JOIN M m ON m.menu_item_id = l.menu_item_id),
BK AS (SELECT f.customer_id, sum(l.line_total) AS v FROM FB f JOIN L l ON l.order_id = f.order_id GROUP BY f.customer_id, f.order_id),
CT AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS spend FROM FB GROUP BY 1)
SELECT cr.category, avg(bk.v) AS avg_basket_value, avg(ct.orders) AS avg_orders, avg(ct.spend) AS avg_spend
FROM CR cr JOIN BK bk ON bk.customer_id = cr.customer_id JOIN CT ct ON ct.customer_id = cr.customer_id
GROUP BY 1
