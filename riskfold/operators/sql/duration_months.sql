-- Duration text as months: first token when it says 'month', token x 12 when it says 'year'.
SELECT loan_id,
  CASE WHEN contains(employment_length, 'month') THEN TRY_CAST(NULLIF(regexp_extract(employment_length, '^\s*([+-]?\d+)(\s|$)', 1), '') AS INTEGER)
       WHEN contains(employment_length, 'year') THEN TRY_CAST(NULLIF(regexp_extract(employment_length, '^\s*([+-]?\d+)(\s|$)', 1), '') AS INTEGER) * 12 END AS employment_months,
  CASE WHEN contains(residence_history, 'month') THEN TRY_CAST(NULLIF(regexp_extract(residence_history, '^\s*([+-]?\d+)(\s|$)', 1), '') AS INTEGER)
       WHEN contains(residence_history, 'year') THEN TRY_CAST(NULLIF(regexp_extract(residence_history, '^\s*([+-]?\d+)(\s|$)', 1), '') AS INTEGER) * 12 END AS residence_months
FROM loan_history
