-- Loyal members' orders by weather and hour.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers),
S AS (SELECT SegmentID AS segment_id, SegmentName AS segment_name FROM customer_segments),
W AS (
    SELECT LocationID AS location_id, FactDate AS fact_date, Weather AS weather, HiTemp AS high_temp,
           LoTemp AS low_temp, LocalEvent AS local_event
    FROM external_factors)
SELECT k.segment_id, s.segment_name, w.weather,
       CAST(hour(CAST(try_strptime(f.order_time, '%H:%M:%S') AS TIMESTAMP)) AS INTEGER) AS hour_of_day, count(*) AS order_count
FROM F f JOIN K0 k ON k.customer_id = f.customer_id JOIN S s ON s.segment_id = k.segment_id
JOIN W w ON w.fact_date = f.order_date AND w.location_id = f.store_location_id
WHERE k.segment_id = 3 GROUP BY 1, 2, 3, 4
