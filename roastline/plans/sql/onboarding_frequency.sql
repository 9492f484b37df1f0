-- Orders in members' first 30 days.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers),
P AS (
    SELECT f.customer_id, f.order_id, date_diff('day', k.join_date, f.order_date) AS d
    FROM F f JOIN K0 k ON k.customer_id = f.customer_id WHERE f.order_date IS NOT NULL)
SELECT CASE WHEN d <= 7 THEN '0–7 days' WHEN d <= 14 THEN '8–14 days' ELSE '15–30 days' END AS bucket,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) / count(DISTINCT customer_id) AS avg_orders_per_customer
FROM P WHERE d BETWEEN 0 AND 30 GROUP BY 1
