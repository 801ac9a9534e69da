-- Customer-months with at least one transaction.
WITH known_customers AS (
    SELECT DISTINCT customer_id FROM bank_customers
),
t AS (
    SELECT f.*
    FROM bank_transactions f
    WHERE f.category IN ('Groceries', 'Dining', 'Utilities', 'Travel', 'Healthcare',
                         'Entertainment', 'Transfer', 'ATM Withdrawal', 'Payroll', 'Fees')
      AND f.customer_id IN (SELECT customer_id FROM known_customers)
)
SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS activity_month, count(*) AS txn_count
FROM t
GROUP BY 1, 2
HAVING count(*) >= 1
