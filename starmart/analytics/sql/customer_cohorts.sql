WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ${order_lines} WHERE customer_id IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS members FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, sum(amount) AS amount,
       active_customers / members AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, members
