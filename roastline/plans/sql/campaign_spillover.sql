-- Non-promoted revenue after exposure.
{order_facts},
X AS (
    SELECT ExposureID AS exposure_id, CustomerID AS customer_id, CampaignID AS campaign_id,
           lower(Channel) AS channel, ExposureAt AS exposure_date
    FROM exposure_log),
CMP AS (
    SELECT CampaignID AS campaign_id, MenuItemID AS menu_item_id, Name AS campaign_name,
           TargetSegment AS target_segment, Channel AS channel, CAST(DiscountRate AS DECIMAL(4,2)) AS discount_rate,
           StartDate AS start_date, EndDate AS end_date
    FROM offer_campaigns),
B AS (SELECT DISTINCT customer_id FROM F WHERE customer_id IS NOT NULL),
XE AS (SELECT * FROM X WHERE campaign_id = 102),
PR AS (
    SELECT f.customer_id, (SELECT coalesce(sum(l.line_total), 0) FROM L l WHERE l.order_id = f.order_id
        AND l.menu_item_id <> (SELECT menu_item_id FROM CMP WHERE campaign_id = 102)) AS v
    FROM F f JOIN XE e ON e.customer_id = f.customer_id AND f.order_date >= CAST(e.exposure_date AS DATE)),
R AS (SELECT customer_id, sum(v) AS r FROM PR GROUP BY 1)
SELECT CASE WHEN b.customer_id IN (SELECT customer_id FROM XE) THEN 'Exposed' ELSE 'NotExposed' END AS exposure_group,
       avg(coalesce(r.r, 0)) AS avg_non_promoted_revenue
FROM B b LEFT JOIN R r ON r.customer_id = b.customer_id GROUP BY 1
