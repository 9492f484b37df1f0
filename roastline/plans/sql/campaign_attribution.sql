-- Each order goes to the last campaign its customer saw in the 30 days before.
{order_facts},
seen AS (
    SELECT o.order_id, e.CampaignID AS campaign_id,
           row_number() OVER (PARTITION BY o.order_id ORDER BY e.ExposureAt DESC, e.CampaignID) AS place
    FROM F o JOIN exposure_log e ON e.CustomerID = o.customer_id
     AND e.ExposureAt <= o.order_date AND o.order_date <= e.ExposureAt + INTERVAL 30 DAY),
credited AS (
    SELECT s.campaign_id, o.* FROM F o LEFT JOIN seen s ON s.order_id = o.order_id AND s.place = 1),
reach AS (
    SELECT CampaignID AS campaign_id, count(DISTINCT CustomerID) AS exposed_customers
    FROM exposure_log WHERE CampaignID IS NOT NULL GROUP BY 1
    UNION ALL SELECT NULL, 0)
SELECT r.campaign_id, any_value(c.Name) AS campaign_name, any_value(r.exposed_customers) AS exposed_customers,
       count(o.order_id) AS orders, count(DISTINCT o.customer_id) AS buyers,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM reach r
LEFT JOIN credited o ON o.campaign_id IS NOT DISTINCT FROM r.campaign_id
LEFT JOIN offer_campaigns c ON c.CampaignID = r.campaign_id
GROUP BY r.campaign_id
