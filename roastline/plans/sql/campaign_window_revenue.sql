-- Campaign-window revenue, exposed against not.
{order_facts},
X AS (
    SELECT ExposureID AS exposure_id, CustomerID AS customer_id, CampaignID AS campaign_id,
           lower(Channel) AS channel, ExposureAt AS exposure_date
    FROM exposure_log),
CMP AS (
    SELECT CampaignID AS campaign_id, MenuItemID AS menu_item_id, Name AS campaign_name,
           TargetSegment AS target_segment, Channel AS channel, CAST(DiscountRate AS DECIMAL(4,2)) AS discount_rate,
           StartDate AS start_date, EndDate AS end_date
    FROM offer_campaigns)
SELECT CASE WHEN f.customer_id IN (SELECT customer_id FROM X WHERE campaign_id = 102 AND customer_id IS NOT NULL)
            THEN 'Exposed' ELSE 'Not Exposed' END AS exposure_group,
       count(DISTINCT f.customer_id) AS num_customers, CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS total_revenue,
       avg(f.total_amount) AS avg_revenue_per_order
FROM F f, (SELECT start_date, end_date FROM CMP WHERE campaign_id = 102) c
WHERE f.order_date BETWEEN c.start_date AND c.end_date GROUP BY 1
