-- Exposures per customer and campaign split into sessions at gaps of more than 30 minutes.
WITH X AS (
    SELECT CustomerID AS customer_id, CampaignID AS campaign_id,
           CAST(ExposureAt AS TIMESTAMP) AS ts
    FROM exposure_log WHERE CustomerID IS NOT NULL AND ExposureAt IS NOT NULL),
S AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                     OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM X WINDOW w AS (PARTITION BY customer_id, campaign_id ORDER BY ts)),
N AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_id, campaign_id ORDER BY ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM S)
SELECT customer_id, campaign_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS exposures
FROM N GROUP BY customer_id, campaign_id, session
