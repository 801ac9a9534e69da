-- Feed rows the fact load keeps and skips.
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
SELECT (SELECT count(*) FROM t) AS loaded,
       (SELECT count(*) FROM bank_transactions) - (SELECT count(*) FROM t) AS skipped
