-- Recency, frequency and monetary value over spending rows.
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
metrics AS (
    SELECT customer_id,
           max(txn_date) AS last_txn_date,
           CAST(DATE '2026-06-30' - max(txn_date) AS INTEGER) AS days_since_last_txn,
           count(*) AS frequency,
           CAST(sum(-amount) AS DECIMAL(22,2)) AS monetary
    FROM t
    WHERE amount < 0
    GROUP BY customer_id
)
SELECT * FROM metrics
