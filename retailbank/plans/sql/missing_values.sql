-- Null count per customer dimension column that has nulls.
WITH first_extract AS (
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
counts AS (
    SELECT count(*) FILTER (WHERE account_number IS NULL) AS account_number,
           count(*) FILTER (WHERE customer_name IS NULL) AS customer_name,
           count(*) FILTER (WHERE age IS NULL) AS age,
           count(*) FILTER (WHERE employment_status IS NULL) AS employment_status,
           count(*) FILTER (WHERE segment IS NULL) AS segment,
           count(*) FILTER (WHERE credit_score IS NULL) AS credit_score,
           count(*) FILTER (WHERE credit_tier IS NULL) AS credit_tier,
           count(*) FILTER (WHERE annual_income IS NULL) AS annual_income,
           count(*) FILTER (WHERE has_active_loan IS NULL) AS has_active_loan,
           count(*) FILTER (WHERE mortgage_balance IS NULL) AS mortgage_balance,
           count(*) FILTER (WHERE overdraft_protection IS NULL) AS overdraft_protection,
           count(*) FILTER (WHERE is_online_banking IS NULL) AS is_online_banking,
           count(*) FILTER (WHERE risk_score IS NULL) AS risk_score,
           count(*) FILTER (WHERE account_type IS NULL) AS account_type,
           count(*) FILTER (WHERE account_created_date IS NULL) AS account_created_date,
           count(*) FILTER (WHERE current_balance IS NULL) AS current_balance
    FROM profile
)
SELECT column_name, missing
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE missing)
WHERE missing > 0
