-- First posted row per transaction id.
SELECT transaction_id, customer_id, txn_date, category, amount, channel, posted_at
FROM bank_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY posted_at, customer_id NULLS FIRST, txn_date NULLS FIRST, category NULLS FIRST,
             amount NULLS FIRST, channel NULLS FIRST) = 1
