-- Exposed members who ever bought the promoted item.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers),
S AS (SELECT SegmentID AS segment_id, SegmentName AS segment_name FROM customer_segments),
X AS (
    SELECT ExposureID AS exposure_id, CustomerID AS customer_id, CampaignID AS campaign_id,
           lower(Channel) AS channel, ExposureAt AS exposure_date
    FROM exposure_log),
CMP AS (
    SELECT CampaignID AS campaign_id, MenuItemID AS menu_item_id, Name AS campaign_name,
           TargetSegment AS target_segment, Channel AS channel, CAST(DiscountRate AS DECIMAL(4,2)) AS discount_rate,
           StartDate AS start_date, EndDate AS end_date
    FROM offer_campaigns),
E AS (
    SELECT DISTINCT x.customer_id, k.segment_id FROM X x JOIN K0 k ON k.customer_id = x.customer_id WHERE x.campaign_id = 102),
T AS (
    SELECT DISTINCT f.customer_id FROM F f JOIN L l ON l.order_id = f.order_id
    WHERE l.menu_item_id = (SELECT menu_item_id FROM CMP WHERE campaign_id = 102))
SELECT e.segment_id, s.segment_name, count(*) AS exposed_customers, count(t.customer_id) AS trial_customers,
       count(t.customer_id) / count(*) AS trial_rate
FROM E e LEFT JOIN T t ON t.customer_id = e.customer_id LEFT JOIN S s ON s.segment_id = e.segment_id GROUP BY 1, 2
