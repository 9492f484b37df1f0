-- Repeat customers' share of orders per group.
{order_facts},
P AS (
    SELECT coalesce(CAST(promo_id AS VARCHAR), 'No_Promo') AS promo_id, customer_id, count(*) AS n FROM F GROUP BY 1, 2)
SELECT promo_id, sum(n) AS orders,
       sum(CASE WHEN customer_id IS NOT NULL AND n >= 2 THEN n ELSE 0 END) AS repeat_orders,
       sum(CASE WHEN customer_id IS NOT NULL AND n >= 2 THEN n ELSE 0 END) / sum(n) AS repeat_share
FROM P GROUP BY promo_id
