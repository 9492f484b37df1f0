-- Per promotion group volume, value and basket.
{order_facts}
SELECT coalesce(CAST(promo_id AS VARCHAR), 'No_Promo') AS promo_id, count(DISTINCT order_id) AS total_vol,
       avg(total_amount) AS aov, avg(total_items_in_basket) AS basket_density FROM F GROUP BY 1
