-- Feed rows the fact load skips, with the reason.
SELECT f.*,
       CASE WHEN f.customer_id NOT IN (SELECT customer_id FROM bank_customers) THEN 'unknown_customer'
            ELSE 'unknown_category' END AS reason
FROM bank_transactions f
WHERE f.customer_id NOT IN (SELECT customer_id FROM bank_customers)
   OR f.category IS NULL
   OR f.category NOT IN ('Groceries', 'Dining', 'Utilities', 'Travel', 'Healthcare',
                         'Entertainment', 'Transfer', 'ATM Withdrawal', 'Payroll', 'Fees')
