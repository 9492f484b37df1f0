-- Experiment assignments as delivered.
WITH G AS (
    SELECT CustomerID AS customer_id, CampaignID AS campaign_id, Variant AS variant, AssignedAt AS assignment_time
    FROM experiment_assignments)
SELECT * FROM G
