-- Orders by weekday and hour per segment.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers),
S AS (SELECT SegmentID AS segment_id, SegmentName AS segment_name FROM customer_segments)
SELECT k.segment_id, s.segment_name, dayname(f.order_date) AS day_of_week,
       CAST(hour(CAST(try_strptime(f.order_time, '%H:%M:%S') AS TIMESTAMP)) AS INTEGER) AS hour_of_day, count(*) AS order_count
FROM F f JOIN K0 k ON k.customer_id = f.customer_id JOIN S s ON s.segment_id = k.segment_id
WHERE k.segment_id IN (3, 4) GROUP BY 1, 2, 3, 4
