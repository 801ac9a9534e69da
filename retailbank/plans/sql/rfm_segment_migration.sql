-- Customers per pair of RFM segments at 2026-05-31 and 2026-06-30, each day
-- scored over the spending rows dated up to it.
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
metrics_before AS (
    SELECT customer_id,
           CAST(DATE '2026-05-31' - max(txn_date) AS INTEGER) AS days_since_last_txn,
           count(*) AS frequency,
           CAST(sum(-amount) AS DECIMAL(22,2)) AS monetary
    FROM t
    WHERE amount < 0 AND txn_date <= DATE '2026-05-31'
    GROUP BY customer_id
),
scores_before AS (
    SELECT customer_id,
           6 - ntile(5) OVER (ORDER BY days_since_last_txn, customer_id) AS r_score,
           ntile(5) OVER (ORDER BY frequency, customer_id) AS f_score,
           ntile(5) OVER (ORDER BY monetary, customer_id) AS m_score
    FROM metrics_before
),
segments_before AS (
    SELECT customer_id,
           CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
                WHEN r_score + f_score + m_score >= 10 THEN 'Loyal Customers'
                WHEN r_score + f_score + m_score >= 7 THEN 'Potential Loyalists'
                WHEN r_score >= 4 THEN 'New Customers'
                WHEN r_score <= 2 THEN 'Lost'
                ELSE 'Needs Attention' END AS rfm_segment
    FROM scores_before
),
metrics_after AS (
    SELECT customer_id,
           CAST(DATE '2026-06-30' - max(txn_date) AS INTEGER) AS days_since_last_txn,
           count(*) AS frequency,
           CAST(sum(-amount) AS DECIMAL(22,2)) AS monetary
    FROM t
    WHERE amount < 0 AND txn_date <= DATE '2026-06-30'
    GROUP BY customer_id
),
scores_after AS (
    SELECT customer_id,
           6 - ntile(5) OVER (ORDER BY days_since_last_txn, customer_id) AS r_score,
           ntile(5) OVER (ORDER BY frequency, customer_id) AS f_score,
           ntile(5) OVER (ORDER BY monetary, customer_id) AS m_score
    FROM metrics_after
),
segments_after AS (
    SELECT customer_id,
           CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
                WHEN r_score + f_score + m_score >= 10 THEN 'Loyal Customers'
                WHEN r_score + f_score + m_score >= 7 THEN 'Potential Loyalists'
                WHEN r_score >= 4 THEN 'New Customers'
                WHEN r_score <= 2 THEN 'Lost'
                ELSE 'Needs Attention' END AS rfm_segment
    FROM scores_after
)
SELECT coalesce(b.rfm_segment, 'Unscored') AS from_segment,
       coalesce(a.rfm_segment, 'Unscored') AS to_segment,
       count(*) AS customers
FROM segments_before b FULL OUTER JOIN segments_after a USING (customer_id)
GROUP BY 1, 2
ORDER BY from_segment, to_segment
