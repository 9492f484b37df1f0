-- Lifetime orders of category buyers against the rest.
{order_facts},
B AS (SELECT customer_id, count(*) AS n FROM F WHERE customer_id IS NOT NULL GROUP BY 1),
SB AS (SELECT DISTINCT f.customer_id FROM F f JOIN L l ON l.order_id = f.order_id
       WHERE l.menu_item_id IN (SELECT MenuItemID FROM menu WHERE Category = 'Seasonal'))
SELECT CASE WHEN sb.customer_id IS NOT NULL THEN 'SeasonalBuyer' ELSE 'NonSeasonal' END AS buyer_type,
       avg(b.n) AS avg_orders_per_customer, count(*) AS num_customers
FROM B b LEFT JOIN SB sb ON sb.customer_id = b.customer_id GROUP BY 1
