-- Customers per first-transaction month.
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
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(txn_date)) AS DATE) AS cohort_month FROM t GROUP BY 1
)
SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1 ORDER BY 1
