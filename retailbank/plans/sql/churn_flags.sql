-- Churn status of every transacting customer at 2026-06-30.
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
),
activity AS (
    SELECT customer_id,
           min(txn_date) AS first_txn_date,
           max(txn_date) AS last_txn_date,
           count(*) AS total_transactions,
           CAST(sum(CASE WHEN amount < 0 THEN -amount END) AS DECIMAL(22,2)) AS total_spend
    FROM t
    GROUP BY customer_id
),
churn AS (
    SELECT p.customer_id, p.customer_name, p.segment, p.credit_tier, p.annual_income,
           a.last_txn_date,
           CAST(DATE '2026-06-30' - a.last_txn_date AS INTEGER) AS days_since_last_txn,
           a.total_transactions, a.total_spend,
           CASE WHEN DATE '2026-06-30' - a.last_txn_date >= 90 THEN 'Churned'
                WHEN DATE '2026-06-30' - a.last_txn_date >= 60 THEN 'At Risk'
                WHEN DATE '2026-06-30' - a.last_txn_date >= 30 THEN 'Slipping'
                ELSE 'Active' END AS churn_status
    FROM activity a JOIN profile p USING (customer_id)
)
SELECT * FROM churn
ORDER BY days_since_last_txn DESC, customer_id
