-- Offer campaigns.
WITH CMP AS (
    SELECT CampaignID AS campaign_id, MenuItemID AS menu_item_id, Name AS campaign_name,
           TargetSegment AS target_segment, Channel AS channel, CAST(DiscountRate AS DECIMAL(4,2)) AS discount_rate,
           StartDate AS start_date, EndDate AS end_date
    FROM offer_campaigns)
SELECT * FROM CMP
