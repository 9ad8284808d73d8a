-- Null count (NaN counts) of every loan column; candidates exclude the key and the label.
SELECT column_name, null_count, null_count > 0 AND column_name NOT IN ('loan_id', 'default') AS is_candidate
FROM (
  SELECT 'loan_id' AS column_name, CAST(count_if((loan_id IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'checking_balance' AS column_name, CAST(count_if((checking_balance IS NULL OR isnan(checking_balance))) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'months_loan_duration' AS column_name, CAST(count_if((months_loan_duration IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'credit_history' AS column_name, CAST(count_if((credit_history IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'purpose' AS column_name, CAST(count_if((purpose IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'amount' AS column_name, CAST(count_if((amount IS NULL OR isnan(amount))) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'savings_balance' AS column_name, CAST(count_if((savings_balance IS NULL OR isnan(savings_balance))) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'employment_length' AS column_name, CAST(count_if((employment_length IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'installment_rate' AS column_name, CAST(count_if((installment_rate IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'personal_status' AS column_name, CAST(count_if((personal_status IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'other_debtors' AS column_name, CAST(count_if((other_debtors IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'residence_history' AS column_name, CAST(count_if((residence_history IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'property' AS column_name, CAST(count_if((property IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'age' AS column_name, CAST(count_if((age IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'installment_plan' AS column_name, CAST(count_if((installment_plan IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'housing' AS column_name, CAST(count_if((housing IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'existing_credits' AS column_name, CAST(count_if((existing_credits IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'dependents' AS column_name, CAST(count_if((dependents IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'telephone' AS column_name, CAST(count_if((telephone IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'foreign_worker' AS column_name, CAST(count_if((foreign_worker IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'job' AS column_name, CAST(count_if((job IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'gender' AS column_name, CAST(count_if((gender IS NULL)) AS BIGINT) AS null_count FROM loan_history
  UNION ALL SELECT 'default' AS column_name, CAST(count_if(("default" IS NULL)) AS BIGINT) AS null_count FROM loan_history
)
