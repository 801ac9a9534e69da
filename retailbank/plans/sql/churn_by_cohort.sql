-- Customers per first-transaction cohort and churn status at 2026-06-30.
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
activity AS (
    SELECT customer_id, min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
    FROM t
    GROUP BY customer_id
),
labelled AS (
    SELECT CAST(date_trunc('month', first_txn_date) AS DATE) AS cohort_month,
           CASE WHEN DATE '2026-06-30' - last_txn_date >= 90 THEN 'Churned'
                WHEN DATE '2026-06-30' - last_txn_date >= 60 THEN 'At Risk'
                WHEN DATE '2026-06-30' - last_txn_date >= 30 THEN 'Slipping'
                ELSE 'Active' END AS churn_status
    FROM activity
)
SELECT cohort_month, churn_status,
       CAST(CASE churn_status WHEN 'Active' THEN 1 WHEN 'Slipping' THEN 2
                              WHEN 'At Risk' THEN 3 ELSE 4 END AS INTEGER) AS status_order,
       count(*) AS customers
FROM labelled
GROUP BY 1, 2
ORDER BY cohort_month, status_order
