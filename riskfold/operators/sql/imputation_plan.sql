-- Imputation decision: chi-square above the 5% critical value, or over 5% missing when the test is skipped.
WITH cells AS (
  SELECT 'checking_balance' AS column_name, count_if((checking_balance IS NULL OR isnan(checking_balance))) AS missing_count, count(*) AS n_rows, count_if((checking_balance IS NULL OR isnan(checking_balance)) AND "default" = 0) AS a, count_if((checking_balance IS NULL OR isnan(checking_balance)) AND "default" = 1) AS b, count_if(NOT (checking_balance IS NULL OR isnan(checking_balance)) AND "default" = 0) AS c, count_if(NOT (checking_balance IS NULL OR isnan(checking_balance)) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'months_loan_duration' AS column_name, count_if((months_loan_duration IS NULL)) AS missing_count, count(*) AS n_rows, count_if((months_loan_duration IS NULL) AND "default" = 0) AS a, count_if((months_loan_duration IS NULL) AND "default" = 1) AS b, count_if(NOT (months_loan_duration IS NULL) AND "default" = 0) AS c, count_if(NOT (months_loan_duration IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'credit_history' AS column_name, count_if((credit_history IS NULL)) AS missing_count, count(*) AS n_rows, count_if((credit_history IS NULL) AND "default" = 0) AS a, count_if((credit_history IS NULL) AND "default" = 1) AS b, count_if(NOT (credit_history IS NULL) AND "default" = 0) AS c, count_if(NOT (credit_history IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'purpose' AS column_name, count_if((purpose IS NULL)) AS missing_count, count(*) AS n_rows, count_if((purpose IS NULL) AND "default" = 0) AS a, count_if((purpose IS NULL) AND "default" = 1) AS b, count_if(NOT (purpose IS NULL) AND "default" = 0) AS c, count_if(NOT (purpose IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'amount' AS column_name, count_if((amount IS NULL OR isnan(amount))) AS missing_count, count(*) AS n_rows, count_if((amount IS NULL OR isnan(amount)) AND "default" = 0) AS a, count_if((amount IS NULL OR isnan(amount)) AND "default" = 1) AS b, count_if(NOT (amount IS NULL OR isnan(amount)) AND "default" = 0) AS c, count_if(NOT (amount IS NULL OR isnan(amount)) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'savings_balance' AS column_name, count_if((savings_balance IS NULL OR isnan(savings_balance))) AS missing_count, count(*) AS n_rows, count_if((savings_balance IS NULL OR isnan(savings_balance)) AND "default" = 0) AS a, count_if((savings_balance IS NULL OR isnan(savings_balance)) AND "default" = 1) AS b, count_if(NOT (savings_balance IS NULL OR isnan(savings_balance)) AND "default" = 0) AS c, count_if(NOT (savings_balance IS NULL OR isnan(savings_balance)) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'employment_length' AS column_name, count_if((employment_length IS NULL)) AS missing_count, count(*) AS n_rows, count_if((employment_length IS NULL) AND "default" = 0) AS a, count_if((employment_length IS NULL) AND "default" = 1) AS b, count_if(NOT (employment_length IS NULL) AND "default" = 0) AS c, count_if(NOT (employment_length IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'installment_rate' AS column_name, count_if((installment_rate IS NULL)) AS missing_count, count(*) AS n_rows, count_if((installment_rate IS NULL) AND "default" = 0) AS a, count_if((installment_rate IS NULL) AND "default" = 1) AS b, count_if(NOT (installment_rate IS NULL) AND "default" = 0) AS c, count_if(NOT (installment_rate IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'personal_status' AS column_name, count_if((personal_status IS NULL)) AS missing_count, count(*) AS n_rows, count_if((personal_status IS NULL) AND "default" = 0) AS a, count_if((personal_status IS NULL) AND "default" = 1) AS b, count_if(NOT (personal_status IS NULL) AND "default" = 0) AS c, count_if(NOT (personal_status IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'other_debtors' AS column_name, count_if((other_debtors IS NULL)) AS missing_count, count(*) AS n_rows, count_if((other_debtors IS NULL) AND "default" = 0) AS a, count_if((other_debtors IS NULL) AND "default" = 1) AS b, count_if(NOT (other_debtors IS NULL) AND "default" = 0) AS c, count_if(NOT (other_debtors IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'residence_history' AS column_name, count_if((residence_history IS NULL)) AS missing_count, count(*) AS n_rows, count_if((residence_history IS NULL) AND "default" = 0) AS a, count_if((residence_history IS NULL) AND "default" = 1) AS b, count_if(NOT (residence_history IS NULL) AND "default" = 0) AS c, count_if(NOT (residence_history IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'property' AS column_name, count_if((property IS NULL)) AS missing_count, count(*) AS n_rows, count_if((property IS NULL) AND "default" = 0) AS a, count_if((property IS NULL) AND "default" = 1) AS b, count_if(NOT (property IS NULL) AND "default" = 0) AS c, count_if(NOT (property IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'age' AS column_name, count_if((age IS NULL)) AS missing_count, count(*) AS n_rows, count_if((age IS NULL) AND "default" = 0) AS a, count_if((age IS NULL) AND "default" = 1) AS b, count_if(NOT (age IS NULL) AND "default" = 0) AS c, count_if(NOT (age IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'installment_plan' AS column_name, count_if((installment_plan IS NULL)) AS missing_count, count(*) AS n_rows, count_if((installment_plan IS NULL) AND "default" = 0) AS a, count_if((installment_plan IS NULL) AND "default" = 1) AS b, count_if(NOT (installment_plan IS NULL) AND "default" = 0) AS c, count_if(NOT (installment_plan IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'housing' AS column_name, count_if((housing IS NULL)) AS missing_count, count(*) AS n_rows, count_if((housing IS NULL) AND "default" = 0) AS a, count_if((housing IS NULL) AND "default" = 1) AS b, count_if(NOT (housing IS NULL) AND "default" = 0) AS c, count_if(NOT (housing IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'existing_credits' AS column_name, count_if((existing_credits IS NULL)) AS missing_count, count(*) AS n_rows, count_if((existing_credits IS NULL) AND "default" = 0) AS a, count_if((existing_credits IS NULL) AND "default" = 1) AS b, count_if(NOT (existing_credits IS NULL) AND "default" = 0) AS c, count_if(NOT (existing_credits IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'dependents' AS column_name, count_if((dependents IS NULL)) AS missing_count, count(*) AS n_rows, count_if((dependents IS NULL) AND "default" = 0) AS a, count_if((dependents IS NULL) AND "default" = 1) AS b, count_if(NOT (dependents IS NULL) AND "default" = 0) AS c, count_if(NOT (dependents IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'telephone' AS column_name, count_if((telephone IS NULL)) AS missing_count, count(*) AS n_rows, count_if((telephone IS NULL) AND "default" = 0) AS a, count_if((telephone IS NULL) AND "default" = 1) AS b, count_if(NOT (telephone IS NULL) AND "default" = 0) AS c, count_if(NOT (telephone IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'foreign_worker' AS column_name, count_if((foreign_worker IS NULL)) AS missing_count, count(*) AS n_rows, count_if((foreign_worker IS NULL) AND "default" = 0) AS a, count_if((foreign_worker IS NULL) AND "default" = 1) AS b, count_if(NOT (foreign_worker IS NULL) AND "default" = 0) AS c, count_if(NOT (foreign_worker IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'job' AS column_name, count_if((job IS NULL)) AS missing_count, count(*) AS n_rows, count_if((job IS NULL) AND "default" = 0) AS a, count_if((job IS NULL) AND "default" = 1) AS b, count_if(NOT (job IS NULL) AND "default" = 0) AS c, count_if(NOT (job IS NULL) AND "default" = 1) AS d FROM loan_history
  UNION ALL SELECT 'gender' AS column_name, count_if((gender IS NULL)) AS missing_count, count(*) AS n_rows, count_if((gender IS NULL) AND "default" = 0) AS a, count_if((gender IS NULL) AND "default" = 1) AS b, count_if(NOT (gender IS NULL) AND "default" = 0) AS c, count_if(NOT (gender IS NULL) AND "default" = 1) AS d FROM loan_history
), scored AS (
  SELECT *, CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN
    (a + b + c + d)::DOUBLE * power(greatest(abs(a::DOUBLE * d - b::DOUBLE * c) - (a + b + c + d) / 2.0, 0.0), 2)
      / ((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)) END AS chi2
  FROM cells WHERE missing_count > 0
)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count, missing_count::DOUBLE / n_rows AS missing_share, chi2,
  CASE WHEN chi2 IS NULL THEN CASE WHEN missing_count::DOUBLE / n_rows > 0.05 THEN 'must-impute' ELSE 'not-necessary' END
       WHEN chi2 > 3.841458820694124 THEN 'must-impute' ELSE 'not-necessary' END AS decision
FROM scored
