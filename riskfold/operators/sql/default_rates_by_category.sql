-- Loans, defaults and default rate per level (null included) of every text column over labelled rows.
SELECT column_name, level, CAST(count(*) AS BIGINT) AS loans, CAST(count_if(y = 1) AS BIGINT) AS defaults, count_if(y = 1)::DOUBLE / count(*) AS default_rate
FROM (SELECT 'credit_history' AS column_name, credit_history AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'purpose' AS column_name, purpose AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'employment_length' AS column_name, employment_length AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'personal_status' AS column_name, personal_status AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'other_debtors' AS column_name, other_debtors AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'residence_history' AS column_name, residence_history AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'property' AS column_name, property AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'installment_plan' AS column_name, installment_plan AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'housing' AS column_name, housing AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'telephone' AS column_name, telephone AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'foreign_worker' AS column_name, foreign_worker AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'job' AS column_name, job AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL UNION ALL SELECT 'gender' AS column_name, gender AS level, "default" AS y FROM loan_history WHERE "default" IS NOT NULL) GROUP BY column_name, level
