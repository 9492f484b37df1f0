-- Per-customer lifetime value inputs.
{order_facts},
LTV AS (
    SELECT customer_id, avg(total_amount) AS aov, max(order_date) AS last_order, min(order_date) AS first_order,
           count(DISTINCT order_id) AS total_orders,
           CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS total_revenue,
           CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS lifespan_days,
           (date_diff('day', min(order_date), max(order_date)) + 1) / 30.0 AS lifespan_months,
           count(DISTINCT order_id) / ((date_diff('day', min(order_date), max(order_date)) + 1) / 30.0) AS monthly_frequency
    FROM F WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT * FROM LTV
