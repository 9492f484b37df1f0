-- Basket and lifetime value, promoted against not.
{order_facts},
BK AS (
    SELECT f.order_id, f.customer_id, CASE WHEN f.promo_id IS NOT NULL THEN 'Promo' ELSE 'NoPromo' END AS promo_group,
           sum(l.line_total) AS v FROM F f JOIN L l ON l.order_id = f.order_id WHERE f.customer_id IS NOT NULL GROUP BY 1, 2, 3),
CT AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS spend FROM F WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT bk.promo_group, avg(bk.v) AS avg_basket_value, avg(ct.spend) AS avg_total_spend, avg(ct.orders) AS avg_orders
FROM BK bk JOIN CT ct ON ct.customer_id = bk.customer_id GROUP BY 1
