-- Activity after first exposure per channel.
{order_facts},
X AS (
    SELECT ExposureID AS exposure_id, CustomerID AS customer_id, CampaignID AS campaign_id,
           lower(Channel) AS channel, ExposureAt AS exposure_date
    FROM exposure_log),
U AS (
    SELECT customer_id, campaign_id, channel, CAST(min(exposure_date) AS DATE) AS first FROM X
    WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3),
N AS (
    SELECT u.customer_id, u.channel, count(f.order_id) AS n, sum(f.total_amount) AS r
    FROM U u LEFT JOIN F f ON f.customer_id = u.customer_id AND f.order_date >= u.first
    GROUP BY u.customer_id, u.campaign_id, u.channel)
SELECT channel, count(DISTINCT customer_id) AS customers, avg(n) AS avg_orders_after, avg(r) AS avg_revenue_after
FROM N GROUP BY channel
