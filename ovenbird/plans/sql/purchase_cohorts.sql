-- purchase_cohorts
, act AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
    FROM fact WHERE transaction_date IS NOT NULL
), coh AS (
    SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(DISTINCT a.customer_id) AS active_customers,
       any_value(s.cohort_size) AS cohort_size,
       CAST(count(DISTINCT a.customer_id) AS DOUBLE) / any_value(s.cohort_size) AS retention
FROM act a JOIN coh c ON a.customer_id = c.customer_id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since
