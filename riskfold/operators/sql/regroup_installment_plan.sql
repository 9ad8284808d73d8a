-- Bank and store plans grouped, exact 'none' kept apart, anything else null.
SELECT loan_id, installment_plan,
  CASE WHEN installment_plan IN ('bank', 'stores') THEN 'Bank/Stores Plan' WHEN installment_plan = 'none' THEN 'None' END AS installment_plan_grouped
FROM loan_history
