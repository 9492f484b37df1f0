-- Loyal share by earliest ordering hour.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers),
H AS (
    SELECT f.customer_id, min(CAST(hour(CAST(try_strptime(f.order_time, '%H:%M:%S') AS TIMESTAMP)) AS INTEGER)) AS hour_of_day
    FROM F f WHERE f.customer_id IS NOT NULL GROUP BY 1)
SELECT h.hour_of_day, count(*) AS customers, count(CASE WHEN k.segment_id = 3 THEN 1 END) AS loyal_customers,
       count(CASE WHEN k.segment_id = 3 THEN 1 END) / count(*) AS loyal_rate
FROM H h JOIN K0 k ON k.customer_id = h.customer_id GROUP BY 1
