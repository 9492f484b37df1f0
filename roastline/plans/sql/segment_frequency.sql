-- Order frequency and value of loyal and at-risk members.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers),
S AS (SELECT SegmentID AS segment_id, SegmentName AS segment_name FROM customer_segments)
SELECT k.segment_id, s.segment_name, count(DISTINCT k.customer_id) AS num_customers,
       count(DISTINCT f.order_id) AS total_orders,
       count(DISTINCT f.order_id) / count(DISTINCT k.customer_id) AS avg_orders_per_customer,
       avg(f.total_amount) AS avg_order_value
FROM K0 k JOIN S s ON s.segment_id = k.segment_id LEFT JOIN F f ON f.customer_id = k.customer_id
WHERE k.segment_id IN (3, 4) GROUP BY 1, 2
