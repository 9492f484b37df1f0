-- Monthly cohort retention, long form.
{order_facts},
A AS (
    SELECT customer_id, date_trunc('month', order_date) AS m FROM F
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
C AS (SELECT customer_id, min(m) AS cm FROM A GROUP BY customer_id),
Y AS (
    SELECT strftime(C.cm, '%Y-%m') AS cohort_month,
           CAST((year(A.m) - year(C.cm)) * 12 + month(A.m) - month(C.cm) AS INTEGER) AS cohort_index,
           count(DISTINCT A.customer_id) AS customers
    FROM A JOIN C ON A.customer_id = C.customer_id GROUP BY 1, 2)
SELECT cohort_month, cohort_index, customers,
       customers / max(CASE WHEN cohort_index = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS retention
FROM Y
