-- 1 when a telephone number was given (empty text counts).
SELECT loan_id, CASE WHEN telephone IS NOT NULL THEN 1 ELSE 0 END AS has_telephone FROM loan_history
