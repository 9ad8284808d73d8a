-- Request text values never seen in the same column of the history, with request counts.
WITH h AS (SELECT 'credit_history' AS column_name, credit_history AS level FROM loan_history UNION ALL SELECT 'purpose' AS column_name, purpose AS level FROM loan_history UNION ALL SELECT 'employment_length' AS column_name, employment_length AS level FROM loan_history UNION ALL SELECT 'personal_status' AS column_name, personal_status AS level FROM loan_history UNION ALL SELECT 'other_debtors' AS column_name, other_debtors AS level FROM loan_history UNION ALL SELECT 'residence_history' AS column_name, residence_history AS level FROM loan_history UNION ALL SELECT 'property' AS column_name, property AS level FROM loan_history UNION ALL SELECT 'installment_plan' AS column_name, installment_plan AS level FROM loan_history UNION ALL SELECT 'housing' AS column_name, housing AS level FROM loan_history UNION ALL SELECT 'telephone' AS column_name, telephone AS level FROM loan_history UNION ALL SELECT 'foreign_worker' AS column_name, foreign_worker AS level FROM loan_history UNION ALL SELECT 'job' AS column_name, job AS level FROM loan_history UNION ALL SELECT 'gender' AS column_name, gender AS level FROM loan_history), r AS (SELECT 'credit_history' AS column_name, credit_history AS level FROM loan_requests UNION ALL SELECT 'purpose' AS column_name, purpose AS level FROM loan_requests UNION ALL SELECT 'employment_length' AS column_name, employment_length AS level FROM loan_requests UNION ALL SELECT 'personal_status' AS column_name, personal_status AS level FROM loan_requests UNION ALL SELECT 'other_debtors' AS column_name, other_debtors AS level FROM loan_requests UNION ALL SELECT 'residence_history' AS column_name, residence_history AS level FROM loan_requests UNION ALL SELECT 'property' AS column_name, property AS level FROM loan_requests UNION ALL SELECT 'installment_plan' AS column_name, installment_plan AS level FROM loan_requests UNION ALL SELECT 'housing' AS column_name, housing AS level FROM loan_requests UNION ALL SELECT 'telephone' AS column_name, telephone AS level FROM loan_requests UNION ALL SELECT 'foreign_worker' AS column_name, foreign_worker AS level FROM loan_requests UNION ALL SELECT 'job' AS column_name, job AS level FROM loan_requests UNION ALL SELECT 'gender' AS column_name, gender AS level FROM loan_requests)
SELECT column_name, level, CAST(count(*) AS BIGINT) AS request_count
FROM r WHERE level IS NOT NULL AND NOT EXISTS (SELECT 1 FROM h WHERE h.column_name = r.column_name AND h.level = r.level)
GROUP BY column_name, level
