-- The feature side of the split: every column but the label, NaN read as null.
SELECT loan_id, CASE WHEN isnan(checking_balance) THEN NULL ELSE checking_balance END AS checking_balance, months_loan_duration, credit_history, purpose, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(savings_balance) THEN NULL ELSE savings_balance END AS savings_balance, employment_length, installment_rate, personal_status, other_debtors, residence_history, property, age, installment_plan, housing, existing_credits, dependents, telephone, foreign_worker, job, gender FROM loan_history
