-- Counts and sums per known customer and month with at least one transaction.
SELECT
    customer_id,
    CAST(date_trunc('month', txn_date) AS DATE) AS month,
    count(*) AS transactions,
    min(txn_date) AS first_txn_date,
    max(txn_date) AS last_txn_date,
    count(*) FILTER (WHERE amount < 0) AS spending_transactions,
    CAST(-sum(amount) FILTER (WHERE amount < 0) AS DECIMAL(22, 2)) AS total_spend,
    max(txn_date) FILTER (WHERE amount < 0) AS last_spend_date,
    count(*) FILTER (WHERE amount > 0) AS income_transactions,
    CAST(sum(amount) FILTER (WHERE amount > 0) AS DECIMAL(22, 2)) AS total_income
FROM bank_transactions
WHERE customer_id IN (SELECT customer_id FROM bank_customers)
  AND category IN ('Groceries', 'Dining', 'Utilities', 'Travel', 'Healthcare', 'Entertainment',
                   'Transfer', 'ATM Withdrawal', 'Payroll', 'Fees')
GROUP BY ALL
