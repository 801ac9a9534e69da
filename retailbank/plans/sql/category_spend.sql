-- Spend per category over spending rows.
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
groups(category_name, category_group) AS (
    VALUES ('Groceries', 'Spending'), ('Dining', 'Spending'), ('Utilities', 'Spending'),
           ('Travel', 'Spending'), ('Healthcare', 'Spending'), ('Entertainment', 'Spending'),
           ('Transfer', 'Transfer'), ('ATM Withdrawal', 'Transfer'), ('Payroll', 'Income'),
           ('Fees', 'Spending')
),
c AS (
    SELECT category AS category_name, count(*) AS transactions,
           CAST(sum(-amount) AS DECIMAL(22,2)) AS total_spend,
           CAST(sum(-amount) * 100 AS BIGINT) AS spend_cents
    FROM t
    WHERE amount < 0
    GROUP BY 1
)
SELECT c.category_name, g.category_group, c.transactions, c.total_spend,
       CAST((2 * c.spend_cents + c.transactions) // (2 * c.transactions) / 100 AS DECIMAL(12,2)) AS avg_spend
FROM c JOIN groups g USING (category_name)
ORDER BY c.total_spend DESC, c.category_name
