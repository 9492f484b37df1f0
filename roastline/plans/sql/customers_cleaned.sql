-- Members with trimmed emails, blanks as NULL.
WITH K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers)
SELECT customer_id, segment_id, customer_name,
       CASE WHEN trim(email, ' ') = '' THEN NULL ELSE trim(email, ' ') END AS email,
       join_date, loyalty_points FROM K0
