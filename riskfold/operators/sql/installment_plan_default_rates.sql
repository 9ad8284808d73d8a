-- Loans, defaults and default rate per exact installment plan value over labelled rows.
SELECT installment_plan, CAST(count(*) AS BIGINT) AS loans, CAST(count_if("default" = 1) AS BIGINT) AS defaults,
       count_if("default" = 1)::DOUBLE / count(*) AS default_rate
FROM loan_history WHERE "default" IS NOT NULL GROUP BY installment_plan
