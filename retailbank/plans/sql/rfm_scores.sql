-- RFM quintile scores, ties broken by customer id.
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
SELECT customer_id, last_txn_date, days_since_last_txn, frequency, monetary,
       r_score, f_score, m_score, CAST(rfm_total AS INTEGER) AS rfm_total
FROM scores
