-- Orders two weeks after assignment per variant.
{order_facts},
G AS (
    SELECT CustomerID AS customer_id, CampaignID AS campaign_id, Variant AS variant, AssignedAt AS assignment_time
    FROM experiment_assignments),
U AS (
    SELECT customer_id, campaign_id, variant, CAST(min(assignment_time) AS DATE) + 14 AS start FROM G GROUP BY 1, 2, 3),
UN AS (SELECT u.customer_id, u.variant, (SELECT count(*) FROM F f WHERE f.customer_id = u.customer_id AND f.order_date >= u.start) AS c FROM U u),
CV AS (SELECT customer_id, variant, sum(c) AS n FROM UN GROUP BY 1, 2)
SELECT u.variant, count(DISTINCT u.customer_id) AS customers, avg(cv.n) AS avg_orders_after
FROM U u JOIN CV cv ON cv.customer_id = u.customer_id AND cv.variant = u.variant GROUP BY 1
