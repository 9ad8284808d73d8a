-- The label side of the split, one row per stored row.
SELECT loan_id, "default" FROM loan_history
