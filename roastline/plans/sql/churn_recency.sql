-- Churn watch list.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers),
S AS (SELECT SegmentID AS segment_id, SegmentName AS segment_name FROM customer_segments)
SELECT k.customer_id, k.segment_id, s.segment_name, count(*) AS total_orders,
       CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS total_spend,
       CAST(date_diff('day', max(f.order_date), (SELECT max(order_date) FROM F)) AS INTEGER) AS days_since_last_order
FROM K0 k JOIN F f ON f.customer_id = k.customer_id JOIN S s ON s.segment_id = k.segment_id
GROUP BY 1, 2, 3
