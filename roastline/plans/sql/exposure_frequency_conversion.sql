-- Conversion by number of exposures.
{order_facts},
X AS (
    SELECT ExposureID AS exposure_id, CustomerID AS customer_id, CampaignID AS campaign_id,
           lower(Channel) AS channel, ExposureAt AS exposure_date
    FROM exposure_log),
U AS (
    SELECT customer_id, campaign_id, count(*) AS exposure_count, CAST(min(exposure_date) AS DATE) AS first
    FROM X WHERE customer_id IS NOT NULL GROUP BY 1, 2),
C AS (SELECT u.*, EXISTS (SELECT 1 FROM F f WHERE f.customer_id = u.customer_id AND f.order_date >= u.first) AS conv FROM U u)
SELECT exposure_count, count(DISTINCT customer_id) AS customers,
       count(DISTINCT CASE WHEN conv THEN customer_id END) AS converters,
       count(DISTINCT CASE WHEN conv THEN customer_id END) / count(DISTINCT customer_id) AS conversion_rate
FROM C GROUP BY 1
