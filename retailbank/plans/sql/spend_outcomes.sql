-- Customers who spent in the year up to two reporting days: spending of the 90 days before and, for the first day, after.
WITH spending AS (
    SELECT customer_id, txn_date, -amount AS spent
    FROM bank_transactions
    WHERE amount < 0
      AND customer_id IN (SELECT customer_id FROM bank_customers)
      AND category IN ('Groceries', 'Dining', 'Utilities', 'Travel', 'Healthcare', 'Entertainment',
                       'Transfer', 'ATM Withdrawal', 'Payroll', 'Fees')
),
days AS (
    SELECT unnest([DATE '2026-03-31', DATE '2026-06-30']) AS as_of
)
SELECT
    as_of,
    customer_id,
    CAST(coalesce(sum(spent) FILTER (WHERE txn_date <= as_of AND txn_date > as_of - 90), 0) AS DECIMAL(22, 2)) AS recent_spend,
    CASE WHEN as_of = DATE '2026-03-31'
         THEN CAST(coalesce(sum(spent) FILTER (WHERE txn_date > as_of AND txn_date <= as_of + 90), 0) AS DECIMAL(22, 2)) END AS actual_spend
FROM spending CROSS JOIN days
GROUP BY as_of, customer_id
HAVING count(*) FILTER (WHERE txn_date <= as_of AND txn_date > as_of - 365) > 0
