-- Per transacting customer: first and last date, count and spend.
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
    SELECT customer_id,
           min(txn_date) AS first_txn_date,
           max(txn_date) AS last_txn_date,
           count(*) AS total_transactions,
           CAST(sum(CASE WHEN amount < 0 THEN -amount END) AS DECIMAL(22,2)) AS total_spend
    FROM t
    GROUP BY customer_id
)
SELECT * FROM activity
