{order_facts}, dated AS (
    SELECT customer_id, order_date, promo_id FROM f WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), firsts AS (
    SELECT customer_id, min(order_date) AS first FROM dated GROUP BY customer_id
), customers AS (
    SELECT customer_id, first, bool_or(order_date = first AND promo_id IS NOT NULL) AS promoted,
           min(order_date) FILTER (order_date > first) AS second
    FROM dated JOIN firsts USING (customer_id)
    GROUP BY customer_id, first
), counts AS (
    SELECT promoted, coalesce(second, (SELECT max(order_date) FROM dated)) - first AS days,
           count(second) AS returned, count(*) - count(second) AS censored
    FROM customers
    GROUP BY ALL
), risks AS (
    SELECT *, (SELECT sum(b.returned + b.censored) FROM counts b
               WHERE b.promoted = a.promoted AND b.days >= a.days) AS at_risk
    FROM counts a
)
SELECT promoted, days, at_risk, returned, censored,
       (SELECT product(1 - b.returned / b.at_risk) FROM risks b
        WHERE b.promoted = a.promoted AND b.days <= a.days) AS not_returned
FROM risks a
