-- Crossed categories with null parts written as 'nan'.
SELECT loan_id,
  coalesce(job, 'nan') || '_' || coalesce(housing, 'nan') AS job_housing_interaction,
  coalesce(personal_status, 'nan') || '_' || coalesce(housing, 'nan') AS personal_status_housing_interaction,
  coalesce(credit_history, 'nan') || '_' || coalesce(purpose, 'nan') AS credit_history_purpose_interaction
FROM loan_history
