-- Twenty equal-width bins of age, credit score and income.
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
v AS (
    SELECT 'age' AS column_name, CAST(age * 1 AS BIGINT) AS units, 1 AS factor FROM profile WHERE age IS NOT NULL
    UNION ALL
    SELECT 'credit_score' AS column_name, CAST(credit_score * 1 AS BIGINT) AS units, 1 AS factor FROM profile WHERE credit_score IS NOT NULL
    UNION ALL
    SELECT 'annual_income' AS column_name, CAST(annual_income * 100 AS BIGINT) AS units, 100 AS factor FROM profile WHERE annual_income IS NOT NULL
),
b AS (
    SELECT column_name, any_value(factor) AS factor,
           2 * min(units) - CASE WHEN min(units) = max(units) THEN 1 ELSE 0 END AS lo2,
           2 * max(units) + CASE WHEN min(units) = max(units) THEN 1 ELSE 0 END AS hi2
    FROM v GROUP BY 1
),
counts AS (
    SELECT v.column_name, least(19, ((2 * v.units - b.lo2) * 20) // (b.hi2 - b.lo2)) AS bin, count(*) AS n
    FROM v JOIN b USING (column_name)
    GROUP BY 1, 2
),
grid AS (
    SELECT column_name, CAST(bin AS INTEGER) AS bin FROM b, range(20) r(bin)
)
SELECT g.column_name, g.bin,
       b.lo2 / b.factor / 2.0 + g.bin * ((b.hi2 - b.lo2) / b.factor / 2.0 / 20) AS lower,
       b.lo2 / b.factor / 2.0 + g.bin * ((b.hi2 - b.lo2) / b.factor / 2.0 / 20)
           + (b.hi2 - b.lo2) / b.factor / 2.0 / 20 AS upper,
       coalesce(c.n, 0) AS count
FROM grid g JOIN b USING (column_name) LEFT JOIN counts c ON c.column_name = g.column_name AND c.bin = g.bin
ORDER BY 1, 2
