-- RFM metrics, quintile scores and segments.
{order_facts},
MET AS (
    SELECT customer_id,
           CAST(date_diff('day', max(order_date), (SELECT max(order_date) + 1 FROM F)) AS INTEGER) AS recency,
           count(DISTINCT order_id) AS frequency,
           CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS monetary
    FROM F WHERE customer_id IS NOT NULL GROUP BY customer_id),
R AS (
    SELECT *, CASE WHEN recency IS NULL THEN NULL ELSE rank() OVER (ORDER BY recency) END AS kr,
           rank() OVER (ORDER BY monetary) AS km,
           row_number() OVER (ORDER BY frequency, customer_id) AS kf,
           (SELECT count(recency) FROM MET) AS nr, (SELECT count(*) FROM MET) AS n
    FROM MET),
B AS (
    SELECT customer_id, recency, frequency, monetary,
           CAST(6 - CASE WHEN kr = 1 THEN 1 ELSE CAST(ceil(5.0 * (kr - 1) / (nr - 1)) AS INTEGER) END AS INTEGER) AS r_score,
           CAST(CASE WHEN kf = 1 THEN 1 ELSE CAST(ceil(5.0 * (kf - 1) / (n - 1)) AS INTEGER) END AS INTEGER) AS f_score,
           CAST(CASE WHEN km = 1 THEN 1 ELSE CAST(ceil(5.0 * (km - 1) / (n - 1)) AS INTEGER) END AS INTEGER) AS m_score
    FROM R)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
       CASE WHEN r_score IS NULL THEN NULL
            WHEN r_score = 5 AND f_score = 5 THEN 'VIP'
            WHEN r_score >= 4 AND f_score >= 4 THEN 'Champion'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'Recent/New'
            WHEN r_score IN (2, 3) AND f_score >= 4 THEN 'Loyal Customers'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
            ELSE 'Potential Loyalists' END AS segment
FROM B
