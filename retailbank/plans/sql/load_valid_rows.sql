-- Rows published per warehouse table, and input rows set aside per broken rule.
WITH customers AS (
    SELECT customer_id,
           CASE WHEN length(account_number) > 30 THEN 'length:account_number'
                WHEN length(customer_name) > 100 THEN 'length:customer_name'
                WHEN length(employment_status) > 30 THEN 'length:employment_status'
                WHEN length(credit_tier) > 20 THEN 'length:credit_tier'
                WHEN length(account_type) > 30 THEN 'length:account_type' END AS rule
    FROM bank_customers
), feed AS (
    SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = f.customer_id AND c.rule IS NULL)
                THEN 'fk:customer_key'
                WHEN category IS NULL
                  OR category NOT IN ('Groceries', 'Dining', 'Utilities', 'Travel', 'Healthcare',
                                      'Entertainment', 'Transfer', 'ATM Withdrawal', 'Payroll', 'Fees')
                THEN 'fk:category_key'
                WHEN txn_date IS NULL OR txn_date NOT BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'
                THEN 'fk:date_key'
                WHEN length(channel) > 20 THEN 'length:channel' END AS rule
    FROM bank_transactions f
)
SELECT 'dim_date' AS table_name, 'published' AS outcome, 1826 AS row_count
UNION ALL SELECT 'dim_category', 'published', 10
UNION ALL SELECT 'dim_customer', 'published', count(DISTINCT customer_id) FROM customers WHERE rule IS NULL
UNION ALL SELECT 'fact_transaction', 'published', count(*) FROM feed WHERE rule IS NULL
UNION ALL SELECT 'dim_customer', rule, count(*) FROM customers WHERE rule IS NOT NULL GROUP BY rule
UNION ALL SELECT 'fact_transaction', rule, count(*) FROM feed WHERE rule IS NOT NULL GROUP BY rule
