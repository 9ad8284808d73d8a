-- Amount over balance + 1e-6 with null balances as 0; a zero denominator gives null.
SELECT loan_id,
  amount / NULLIF(coalesce(checking_balance, 0.0) + 1e-6, 0.0) AS loan_to_checking_ratio,
  amount / NULLIF(coalesce(savings_balance, 0.0) + 1e-6, 0.0) AS loan_to_savings_ratio,
  amount / NULLIF(coalesce(checking_balance, 0.0) + coalesce(savings_balance, 0.0) + 1e-6, 0.0) AS loan_to_total_ratio
FROM loan_history
