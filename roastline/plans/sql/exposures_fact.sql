-- One row per logged exposure.
WITH X AS (
    SELECT ExposureID AS exposure_id, CustomerID AS customer_id, CampaignID AS campaign_id,
           lower(Channel) AS channel, ExposureAt AS exposure_date
    FROM exposure_log)
SELECT * FROM X
