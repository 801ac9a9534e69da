-- Count, mean, deviation, min, exact quartiles and max of customer numeric columns.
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
)
    SELECT 'age' AS column_name, count(age) AS count,
           avg(CAST(age AS DOUBLE)) AS mean, stddev_samp(CAST(age AS DOUBLE)) AS std,
           CAST(min(age) AS DOUBLE) AS min,
           quantile_cont(CAST(age AS DOUBLE), 0.25) AS p25,
           quantile_cont(CAST(age AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(age AS DOUBLE), 0.75) AS p75,
           CAST(max(age) AS DOUBLE) AS max
    FROM profile
UNION ALL
    SELECT 'credit_score' AS column_name, count(credit_score) AS count,
           avg(CAST(credit_score AS DOUBLE)) AS mean, stddev_samp(CAST(credit_score AS DOUBLE)) AS std,
           CAST(min(credit_score) AS DOUBLE) AS min,
           quantile_cont(CAST(credit_score AS DOUBLE), 0.25) AS p25,
           quantile_cont(CAST(credit_score AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(credit_score AS DOUBLE), 0.75) AS p75,
           CAST(max(credit_score) AS DOUBLE) AS max
    FROM profile
UNION ALL
    SELECT 'annual_income' AS column_name, count(annual_income) AS count,
           avg(CAST(annual_income AS DOUBLE)) AS mean, stddev_samp(CAST(annual_income AS DOUBLE)) AS std,
           CAST(min(annual_income) AS DOUBLE) AS min,
           quantile_cont(CAST(annual_income AS DOUBLE), 0.25) AS p25,
           quantile_cont(CAST(annual_income AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(annual_income AS DOUBLE), 0.75) AS p75,
           CAST(max(annual_income) AS DOUBLE) AS max
    FROM profile
UNION ALL
    SELECT 'current_balance' AS column_name, count(current_balance) AS count,
           avg(CAST(current_balance AS DOUBLE)) AS mean, stddev_samp(CAST(current_balance AS DOUBLE)) AS std,
           CAST(min(current_balance) AS DOUBLE) AS min,
           quantile_cont(CAST(current_balance AS DOUBLE), 0.25) AS p25,
           quantile_cont(CAST(current_balance AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(current_balance AS DOUBLE), 0.75) AS p75,
           CAST(max(current_balance) AS DOUBLE) AS max
    FROM profile
UNION ALL
    SELECT 'risk_score' AS column_name, count(risk_score) AS count,
           avg(CAST(risk_score AS DOUBLE)) AS mean, stddev_samp(CAST(risk_score AS DOUBLE)) AS std,
           CAST(min(risk_score) AS DOUBLE) AS min,
           quantile_cont(CAST(risk_score AS DOUBLE), 0.25) AS p25,
           quantile_cont(CAST(risk_score AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(risk_score AS DOUBLE), 0.75) AS p75,
           CAST(max(risk_score) AS DOUBLE) AS max
    FROM profile
