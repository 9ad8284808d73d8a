-- Good and bad account totals (a non-integer part makes the total null) and the good share.
WITH pulls AS (
  SELECT DISTINCT pull_id, application_id, pulled_at, payload FROM bureau_reports
), typed AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload::JSON) END AS top FROM pulls
), docs AS (
  SELECT *, CASE WHEN top = 'OBJECT' THEN payload::JSON
                 WHEN top = 'ARRAY' AND json_array_length(payload::JSON) = 1 THEN json_extract(payload::JSON, '$[0]') END AS doc
  FROM typed
), reports AS (
  SELECT pull_id, application_id, pulled_at, json_extract(doc, '$.data.consumerfullcredit') AS cfc
  FROM docs WHERE json_type(doc, '$.data.consumerfullcredit') = 'OBJECT'
)
, totals AS (
  SELECT pull_id, application_id, CASE WHEN regexp_matches(json_extract_string(cfc, '$.accountrating.noofotheraccountsgood'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(json_extract_string(cfc, '$.accountrating.noofotheraccountsgood')) AS BIGINT) END + CASE WHEN regexp_matches(json_extract_string(cfc, '$.accountrating.noofretailaccountsgood'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(json_extract_string(cfc, '$.accountrating.noofretailaccountsgood')) AS BIGINT) END + CASE WHEN regexp_matches(json_extract_string(cfc, '$.accountrating.noofcreditcardaccountsgood'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(json_extract_string(cfc, '$.accountrating.noofcreditcardaccountsgood')) AS BIGINT) END + CASE WHEN regexp_matches(json_extract_string(cfc, '$.accountrating.noofpersonalloanaccountsgood'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(json_extract_string(cfc, '$.accountrating.noofpersonalloanaccountsgood')) AS BIGINT) END AS g, CASE WHEN regexp_matches(json_extract_string(cfc, '$.accountrating.noofotheraccountsbad'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(json_extract_string(cfc, '$.accountrating.noofotheraccountsbad')) AS BIGINT) END + CASE WHEN regexp_matches(json_extract_string(cfc, '$.accountrating.noofretailaccountsbad'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(json_extract_string(cfc, '$.accountrating.noofretailaccountsbad')) AS BIGINT) END + CASE WHEN regexp_matches(json_extract_string(cfc, '$.accountrating.noofcreditcardaccountsbad'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(json_extract_string(cfc, '$.accountrating.noofcreditcardaccountsbad')) AS BIGINT) END + CASE WHEN regexp_matches(json_extract_string(cfc, '$.accountrating.noofpersonalloanaccountsbad'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(json_extract_string(cfc, '$.accountrating.noofpersonalloanaccountsbad')) AS BIGINT) END AS b FROM reports
)
SELECT pull_id, application_id, g AS Total_Good_Accounts, b AS Total_Bad_Accounts,
  CASE WHEN g + b <> 0 THEN g::DOUBLE / (g + b) END AS Credit_Health_Ratio
FROM totals
