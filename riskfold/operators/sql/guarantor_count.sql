-- Secured guarantor count read as an integer.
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
SELECT pull_id, application_id, CASE WHEN regexp_matches(json_extract_string(cfc, '$.guarantorcount.guarantorssecured'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(json_extract_string(cfc, '$.guarantorcount.guarantorssecured')) AS BIGINT) END AS guarantor_count FROM reports
