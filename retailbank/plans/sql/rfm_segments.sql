-- RFM segment labels with customer attributes.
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
metrics AS (
    SELECT customer_id,
           max(txn_date) AS last_txn_date,
           CAST(DATE '2026-06-30' - max(txn_date) AS INTEGER) AS days_since_last_txn,
           count(*) AS frequency,
           CAST(sum(-amount) AS DECIMAL(22,2)) AS monetary
    FROM t
    WHERE amount < 0
    GROUP BY customer_id
),
scores AS (
    SELECT *, r_score + f_score + m_score AS rfm_total
    FROM (
        SELECT *,
               CAST(6 - ntile(5) OVER (ORDER BY days_since_last_txn, customer_id) AS INTEGER) AS r_score,
               CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
               CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
        FROM metrics
    ) s
)
SELECT p.customer_id, p.customer_name, p.segment, p.credit_tier,
       s.last_txn_date, s.days_since_last_txn, s.frequency, s.monetary,
       s.r_score, s.f_score, s.m_score, CAST(s.rfm_total AS INTEGER) AS rfm_total,
       CASE WHEN rfm_total >= 13 THEN 'Champions'
                WHEN rfm_total >= 10 THEN 'Loyal Customers'
                WHEN rfm_total >= 7 THEN 'Potential Loyalists'
                WHEN r_score >= 4 THEN 'New Customers'
                WHEN r_score <= 2 THEN 'Lost'
                ELSE 'Needs Attention' END AS rfm_segment
FROM scores s JOIN profile p USING (customer_id)
ORDER BY s.rfm_total DESC, p.customer_id
