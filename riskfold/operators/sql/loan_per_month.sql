-- Amount per month of duration; a zero duration counts as 1e-6.
SELECT loan_id, amount / CASE WHEN months_loan_duration = 0 THEN 1e-6 ELSE months_loan_duration::DOUBLE END AS loan_per_month
FROM loan_history
