-- Spending rows above ten times the customer's mean of the 90 days before.
WITH based AS (
    SELECT transaction_id, customer_id, txn_date, category, amount,
           count(*) OVER earlier AS base_transactions,
           sum(-amount) OVER earlier AS base_spend
    FROM bank_transactions
    WHERE amount < 0
      AND customer_id IN (SELECT customer_id FROM bank_customers)
      AND category IN ('Groceries', 'Dining', 'Utilities', 'Travel', 'Healthcare',
                       'Entertainment', 'Transfer', 'ATM Withdrawal', 'Payroll', 'Fees')
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY txn_date
                       RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT transaction_id, customer_id, txn_date, category, amount, base_transactions,
       CAST(base_spend AS DECIMAL(22,2)) AS base_spend
FROM based
WHERE base_transactions >= 10 AND -amount * base_transactions > 10 * base_spend
