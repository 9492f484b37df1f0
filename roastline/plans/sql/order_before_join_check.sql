-- Orders placed before the member joined.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers)
SELECT f.order_id, f.customer_id, f.order_date, k.join_date FROM F f JOIN K0 k ON k.customer_id = f.customer_id
WHERE f.order_date < k.join_date
