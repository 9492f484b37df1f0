-- Customer x promotion-group observations.
{order_facts},
GRAIN AS (
    SELECT coalesce(CAST(promo_id AS VARCHAR), 'No_Promo') AS promo_id, customer_id,
           avg(total_amount) AS customer_aov, avg(total_items_in_basket) AS customer_basket_size
    FROM F WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM GRAIN
