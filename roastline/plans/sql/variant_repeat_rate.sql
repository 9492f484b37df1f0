-- Orders after assignment per variant for loyal members.
{order_facts},
K0 AS (
    SELECT CustomerID AS customer_id, SegmentID AS segment_id, Name AS customer_name, Email AS email,
           JoinDate AS join_date, LoyaltyPoints AS loyalty_points
    FROM shop_customers),
G AS (
    SELECT CustomerID AS customer_id, CampaignID AS campaign_id, Variant AS variant, AssignedAt AS assignment_time
    FROM experiment_assignments),
ST AS (
    SELECT customer_id, variant, CAST(min(assignment_time) AS DATE) AS start FROM G WHERE campaign_id = 101 GROUP BY 1, 2),
R AS (
    SELECT g.customer_id, g.variant, st.start FROM G g
    JOIN ST st ON st.customer_id = g.customer_id AND st.variant = g.variant
    WHERE g.campaign_id = 101 AND g.customer_id IN (SELECT customer_id FROM K0 WHERE segment_id = 3)),
N AS (
    SELECT r.customer_id, r.variant, r.start,
           (SELECT count(*) FROM F f WHERE f.customer_id = r.customer_id AND f.order_date >= r.start) AS n FROM R r)
SELECT variant, count(DISTINCT customer_id) AS customers, avg(n) AS avg_orders_after FROM N GROUP BY variant
