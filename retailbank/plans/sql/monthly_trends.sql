-- Volume, customers, spend and income per month.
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
m AS (
    SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month,
           count(*) AS total_transactions,
           count(DISTINCT customer_id) AS active_customers,
           CAST(sum(CASE WHEN amount < 0 THEN -amount END) AS DECIMAL(22,2)) AS total_spend,
           CAST(sum(CASE WHEN amount < 0 THEN -amount END) * 100 AS BIGINT) AS spend_cents,
           CAST(sum(CASE WHEN amount > 0 THEN amount END) AS DECIMAL(22,2)) AS total_income_received,
           count(*) FILTER (WHERE amount < 0) AS spending_transactions,
           count(*) FILTER (WHERE amount > 0) AS income_transactions
    FROM t
    GROUP BY 1
)
SELECT month, total_transactions, active_customers, total_spend,
       CASE WHEN spending_transactions > 0 THEN
           CAST((2 * spend_cents + spending_transactions) // (2 * spending_transactions) / 100 AS DECIMAL(12,2))
       END AS avg_transaction_size,
       total_income_received, spending_transactions, income_transactions
FROM m
ORDER BY month
