-- Distinct non-null values of each text column with their 0-based code in binary order.
WITH h AS (SELECT DISTINCT * FROM (SELECT 'credit_history' AS column_name, credit_history AS level FROM loan_history UNION ALL SELECT 'purpose' AS column_name, purpose AS level FROM loan_history UNION ALL SELECT 'employment_length' AS column_name, employment_length AS level FROM loan_history UNION ALL SELECT 'personal_status' AS column_name, personal_status AS level FROM loan_history UNION ALL SELECT 'other_debtors' AS column_name, other_debtors AS level FROM loan_history UNION ALL SELECT 'residence_history' AS column_name, residence_history AS level FROM loan_history UNION ALL SELECT 'property' AS column_name, property AS level FROM loan_history UNION ALL SELECT 'installment_plan' AS column_name, installment_plan AS level FROM loan_history UNION ALL SELECT 'housing' AS column_name, housing AS level FROM loan_history UNION ALL SELECT 'telephone' AS column_name, telephone AS level FROM loan_history UNION ALL SELECT 'foreign_worker' AS column_name, foreign_worker AS level FROM loan_history UNION ALL SELECT 'job' AS column_name, job AS level FROM loan_history UNION ALL SELECT 'gender' AS column_name, gender AS level FROM loan_history) WHERE level IS NOT NULL)
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "binary") - 1 AS INTEGER) AS code FROM h
