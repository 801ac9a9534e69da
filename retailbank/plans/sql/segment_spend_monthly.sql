-- Spend per calendar month and income segment in 2025.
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
first_extract AS (
    SELECT * FROM bank_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY extract_date, account_number NULLS FIRST, customer_name NULLS FIRST,
                 email NULLS FIRST, phone NULLS FIRST, age NULLS FIRST,
                 employment_status NULLS FIRST, account_type NULLS FIRST,
                 current_balance NULLS FIRST, credit_score NULLS FIRST, credit_tier NULLS FIRST,
                 annual_income NULLS FIRST, has_active_loan NULLS FIRST,
                 mortgage_balance NULLS FIRST, overdraft_protection NULLS FIRST,
                 is_online_banking_active NULLS FIRST, last_transaction_amount NULLS FIRST,
                 risk_score NULLS FIRST, account_created_date NULLS FIRST) = 1
),
profile AS (
    SELECT customer_id, account_number, customer_name, age, employment_status,
           CASE WHEN annual_income < 30000 THEN 'Mass Market'
                WHEN annual_income < 75000 THEN 'Mass Affluent'
                WHEN annual_income < 150000 THEN 'Affluent'
                ELSE 'High Net Worth' END AS segment,
           credit_score, credit_tier, annual_income, has_active_loan,
           CAST(coalesce(mortgage_balance, 0) AS DECIMAL(12,2)) AS mortgage_balance,
           overdraft_protection, is_online_banking_active AS is_online_banking,
           risk_score, account_type, account_created_date, current_balance
    FROM first_extract
)
SELECT CAST(date_trunc('month', t.txn_date) AS DATE) AS month, p.segment,
       count(*) AS transactions, CAST(sum(-t.amount) AS DECIMAL(22,2)) AS total_spend
FROM t JOIN profile p USING (customer_id)
WHERE t.amount < 0 AND t.txn_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
ORDER BY month, p.segment
