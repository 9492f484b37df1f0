-- Spend 30 days after against 30 days before each exposure.
{order_facts},
X AS (
    SELECT ExposureID AS exposure_id, CustomerID AS customer_id, CampaignID AS campaign_id,
           lower(Channel) AS channel, ExposureAt AS exposure_date
    FROM exposure_log),
P AS (
    SELECT o.customer_id, o.total_amount,
           CAST(o.order_date AS TIMESTAMP) >= e.exposure_date
               AND CAST(o.order_date AS TIMESTAMP) <= e.exposure_date + INTERVAL 30 DAY AS is_after,
           CAST(o.order_date AS TIMESTAMP) > e.exposure_date - INTERVAL 30 DAY
               AND CAST(o.order_date AS TIMESTAMP) < e.exposure_date AS is_before
    FROM F o JOIN X e ON e.customer_id = o.customer_id
    WHERE o.customer_id IS NOT NULL),
A AS (
    SELECT customer_id,
           CAST(sum(CASE WHEN is_after THEN total_amount END) AS DECIMAL(38,2)) AS spend_after_ad,
           CAST(sum(CASE WHEN is_before THEN total_amount END) AS DECIMAL(38,2)) AS spend_before_ad,
           count(CASE WHEN is_after THEN 1 END) AS na, count(CASE WHEN is_before THEN 1 END) AS nb
    FROM P GROUP BY customer_id)
SELECT customer_id, spend_after_ad, spend_before_ad,
       CAST(spend_after_ad - spend_before_ad AS DECIMAL(38,2)) AS incremental_lift
FROM A WHERE na > 0 AND nb > 0
