-- Customers active on two reporting days, and whether the first day's fell silent for the 90 days after it.
WITH known AS (
    SELECT customer_id, txn_date
    FROM bank_transactions
    WHERE customer_id IN (SELECT customer_id FROM bank_customers)
      AND category IN ('Groceries', 'Dining', 'Utilities', 'Travel', 'Healthcare', 'Entertainment',
                       'Transfer', 'ATM Withdrawal', 'Payroll', 'Fees')
),
days AS (
    SELECT unnest([DATE '2026-03-31', DATE '2026-06-30']) AS as_of
)
SELECT
    as_of,
    customer_id,
    CAST(date_diff('day', max(txn_date) FILTER (WHERE txn_date <= as_of), as_of) AS INTEGER) AS days_since_last_txn,
    CASE WHEN as_of = DATE '2026-03-31'
         THEN count(*) FILTER (WHERE txn_date > as_of AND txn_date <= as_of + 90) = 0 END AS churned
FROM known CROSS JOIN days
GROUP BY as_of, customer_id
HAVING max(txn_date) FILTER (WHERE txn_date <= as_of) > as_of - 90
