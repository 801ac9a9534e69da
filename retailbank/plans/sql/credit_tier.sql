-- Credit tier recomputed from the score, every extract row.
SELECT customer_id, extract_date, credit_score,
       CASE WHEN credit_score IS NULL THEN NULL
            WHEN credit_score < 580 THEN 'Poor'
            WHEN credit_score < 670 THEN 'Fair'
            WHEN credit_score < 740 THEN 'Good'
            WHEN credit_score < 800 THEN 'Very Good'
            ELSE 'Exceptional' END AS credit_tier
FROM bank_customers
