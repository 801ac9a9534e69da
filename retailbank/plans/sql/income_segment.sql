-- Income segment of every extract row; a null income is High Net Worth.
SELECT customer_id, extract_date, annual_income,
       CASE WHEN annual_income < 30000 THEN 'Mass Market'
            WHEN annual_income < 75000 THEN 'Mass Affluent'
            WHEN annual_income < 150000 THEN 'Affluent'
            ELSE 'High Net Worth' END AS segment
FROM bank_customers
