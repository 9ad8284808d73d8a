-- 1 for exactly 'yes', else 0.
SELECT loan_id, CASE WHEN foreign_worker = 'yes' THEN 1 ELSE 0 END AS is_foreign_worker FROM loan_history
