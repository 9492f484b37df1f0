-- Category revenue mix of loyal and at-risk members.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers),
S AS (SELECT SegmentID AS segment_id, SegmentName AS segment_name FROM customer_segments),
M AS (
    SELECT MenuItemID AS menu_item_id, ItemName AS item_name, Category AS category,
           CAST(Price AS DECIMAL(18,2)) AS price, CAST(Cost AS DECIMAL(18,2)) AS cost,
           CASE WHEN Available = 1 THEN true WHEN Available = 0 THEN false END AS is_available
    FROM menu),
R AS (
    SELECT k.segment_id, s.segment_name, m.category, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS category_revenue
    FROM K0 k JOIN S s ON s.segment_id = k.segment_id JOIN F f ON f.customer_id = k.customer_id
    JOIN L l ON l.order_id = f.order_id JOIN M m ON m.menu_item_id = l.menu_item_id
    WHERE k.segment_id IN (3, 4) GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(category_revenue) OVER (PARTITION BY segment_id) <> 0
               THEN category_revenue / sum(category_revenue) OVER (PARTITION BY segment_id) END AS category_share
FROM R
