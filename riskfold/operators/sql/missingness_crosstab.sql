-- Missing and present counts per candidate column and label value.
SELECT column_name, CAST(label AS INTEGER) AS label, CAST(missing AS BIGINT) AS missing, CAST(present AS BIGINT) AS present
FROM (
  SELECT 'checking_balance' AS column_name, "default" AS label, count_if((checking_balance IS NULL OR isnan(checking_balance))) AS missing, count_if(NOT (checking_balance IS NULL OR isnan(checking_balance))) AS present, (SELECT count_if((checking_balance IS NULL OR isnan(checking_balance))) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'months_loan_duration' AS column_name, "default" AS label, count_if((months_loan_duration IS NULL)) AS missing, count_if(NOT (months_loan_duration IS NULL)) AS present, (SELECT count_if((months_loan_duration IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'credit_history' AS column_name, "default" AS label, count_if((credit_history IS NULL)) AS missing, count_if(NOT (credit_history IS NULL)) AS present, (SELECT count_if((credit_history IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'purpose' AS column_name, "default" AS label, count_if((purpose IS NULL)) AS missing, count_if(NOT (purpose IS NULL)) AS present, (SELECT count_if((purpose IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'amount' AS column_name, "default" AS label, count_if((amount IS NULL OR isnan(amount))) AS missing, count_if(NOT (amount IS NULL OR isnan(amount))) AS present, (SELECT count_if((amount IS NULL OR isnan(amount))) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'savings_balance' AS column_name, "default" AS label, count_if((savings_balance IS NULL OR isnan(savings_balance))) AS missing, count_if(NOT (savings_balance IS NULL OR isnan(savings_balance))) AS present, (SELECT count_if((savings_balance IS NULL OR isnan(savings_balance))) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'employment_length' AS column_name, "default" AS label, count_if((employment_length IS NULL)) AS missing, count_if(NOT (employment_length IS NULL)) AS present, (SELECT count_if((employment_length IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'installment_rate' AS column_name, "default" AS label, count_if((installment_rate IS NULL)) AS missing, count_if(NOT (installment_rate IS NULL)) AS present, (SELECT count_if((installment_rate IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'personal_status' AS column_name, "default" AS label, count_if((personal_status IS NULL)) AS missing, count_if(NOT (personal_status IS NULL)) AS present, (SELECT count_if((personal_status IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'other_debtors' AS column_name, "default" AS label, count_if((other_debtors IS NULL)) AS missing, count_if(NOT (other_debtors IS NULL)) AS present, (SELECT count_if((other_debtors IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'residence_history' AS column_name, "default" AS label, count_if((residence_history IS NULL)) AS missing, count_if(NOT (residence_history IS NULL)) AS present, (SELECT count_if((residence_history IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'property' AS column_name, "default" AS label, count_if((property IS NULL)) AS missing, count_if(NOT (property IS NULL)) AS present, (SELECT count_if((property IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'age' AS column_name, "default" AS label, count_if((age IS NULL)) AS missing, count_if(NOT (age IS NULL)) AS present, (SELECT count_if((age IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'installment_plan' AS column_name, "default" AS label, count_if((installment_plan IS NULL)) AS missing, count_if(NOT (installment_plan IS NULL)) AS present, (SELECT count_if((installment_plan IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'housing' AS column_name, "default" AS label, count_if((housing IS NULL)) AS missing, count_if(NOT (housing IS NULL)) AS present, (SELECT count_if((housing IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'existing_credits' AS column_name, "default" AS label, count_if((existing_credits IS NULL)) AS missing, count_if(NOT (existing_credits IS NULL)) AS present, (SELECT count_if((existing_credits IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'dependents' AS column_name, "default" AS label, count_if((dependents IS NULL)) AS missing, count_if(NOT (dependents IS NULL)) AS present, (SELECT count_if((dependents IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'telephone' AS column_name, "default" AS label, count_if((telephone IS NULL)) AS missing, count_if(NOT (telephone IS NULL)) AS present, (SELECT count_if((telephone IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'foreign_worker' AS column_name, "default" AS label, count_if((foreign_worker IS NULL)) AS missing, count_if(NOT (foreign_worker IS NULL)) AS present, (SELECT count_if((foreign_worker IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'job' AS column_name, "default" AS label, count_if((job IS NULL)) AS missing, count_if(NOT (job IS NULL)) AS present, (SELECT count_if((job IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
  UNION ALL SELECT 'gender' AS column_name, "default" AS label, count_if((gender IS NULL)) AS missing, count_if(NOT (gender IS NULL)) AS present, (SELECT count_if((gender IS NULL)) FROM loan_history) AS total_missing FROM loan_history WHERE "default" IS NOT NULL GROUP BY "default"
) WHERE total_missing > 0
