-- Item pairs bought together per segment.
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
I AS (SELECT DISTINCT order_id, menu_item_id FROM L),
O AS (SELECT f.order_id, k.segment_id, s.segment_name FROM F f JOIN K0 k ON k.customer_id = f.customer_id
      JOIN S s ON s.segment_id = k.segment_id),
P AS (SELECT o.segment_id, o.segment_name, a.menu_item_id AS item_a_id, b.menu_item_id AS item_b_id, count(DISTINCT o.order_id) AS cooccurring_orders
      FROM O o JOIN I a ON a.order_id = o.order_id JOIN I b ON b.order_id = o.order_id AND a.menu_item_id < b.menu_item_id
      GROUP BY 1, 2, 3, 4)
SELECT p.segment_id, p.segment_name, p.item_a_id, p.item_b_id, ma.item_name AS item_a, mb.item_name AS item_b, p.cooccurring_orders
FROM P p JOIN M ma ON ma.menu_item_id = p.item_a_id JOIN M mb ON mb.menu_item_id = p.item_b_id
