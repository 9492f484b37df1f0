-- Members with lifetime order metrics.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers),
K AS (
    SELECT k.*, a.first_order, a.last_order, a.total_orders, a.total_spend
    FROM K0 k LEFT JOIN (
        SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
               count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_spend
        FROM F WHERE customer_id IS NOT NULL GROUP BY customer_id) a ON a.customer_id = k.customer_id)
SELECT * FROM K
