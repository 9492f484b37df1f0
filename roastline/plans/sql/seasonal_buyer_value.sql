-- Seasonal buyers against everyone else.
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
        FROM F WHERE customer_id IS NOT NULL GROUP BY customer_id) a ON a.customer_id = k.customer_id),
SB AS (
    SELECT DISTINCT F.customer_id FROM F JOIN L ON L.order_id = F.order_id
    WHERE F.customer_id IS NOT NULL AND L.menu_item_id IN (
        SELECT MenuItemID FROM menu WHERE ItemName IN ('Frosted Pear Latte', 'Winter Spice Mocha',
            'Pumpkin Crumble Latte', 'Cranberry Bliss Bar', 'Gingersnap Cookie', 'Peppered Cocoa',
            'Harvest Apple Cider', 'Candied Yam Muffin', 'Snowfall Chai', 'Maple Ember Latte',
            'Toasted Fig Latte', 'Smoked Vanilla Latte')))
SELECT CASE WHEN SB.customer_id IS NOT NULL THEN 'Seasonal Buyer' ELSE 'Baseline Buyer' END AS bucket,
       avg(K.total_orders) AS average_orders, avg(K.total_spend) AS average_spend
FROM K LEFT JOIN SB ON SB.customer_id = K.customer_id GROUP BY 1
