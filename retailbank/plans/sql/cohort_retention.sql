-- Retention of the June 2022 to June 2025 cohorts, any transaction counts.
WITH known_customers AS (
    SELECT DISTINCT customer_id FROM bank_customers
),
t AS (
    SELECT f.*
    FROM bank_transactions f
    WHERE f.category IN ('Groceries', 'Dining', 'Utilities', 'Travel', 'Healthcare',
                         'Entertainment', 'Transfer', 'ATM Withdrawal', 'Payroll', 'Fees')
      AND f.customer_id IN (SELECT customer_id FROM known_customers)
),
months AS (
    SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS activity_month, count(*) AS txn_count
    FROM t
    GROUP BY 1, 2
),
cohorts AS (
    SELECT customer_id, min(activity_month) AS cohort_month FROM months GROUP BY 1
),
sizes AS (
    SELECT cohort_month, count(*) AS total_customers FROM cohorts GROUP BY 1
)
SELECT c.cohort_month, s.total_customers,
       CAST(12 * (year(m.activity_month) - year(c.cohort_month))
            + month(m.activity_month) - month(c.cohort_month) AS INTEGER) AS month_number,
       count(*) AS active_customers,
       CAST((2 * count(*) * 1000 + s.total_customers) // (2 * s.total_customers) / 10 AS DECIMAL(4,1)) AS retention_pct
FROM months m
JOIN cohorts c USING (customer_id)
JOIN sizes s USING (cohort_month)
WHERE m.txn_count >= 1
  AND c.cohort_month BETWEEN DATE '2022-06-01' AND DATE '2025-06-01'
  AND 12 * (year(m.activity_month) - year(c.cohort_month)) + month(m.activity_month) - month(c.cohort_month)
      BETWEEN 0 AND 12
GROUP BY 1, 2, 3
ORDER BY 1, 3
