-- Distinct pulls whose payload is not a report object (directly or as a one-element array), with the reason.
WITH pulls AS (
  SELECT DISTINCT pull_id, application_id, pulled_at, payload FROM bureau_reports
), typed AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload::JSON) END AS top FROM pulls
), docs AS (
  SELECT *, CASE WHEN top = 'OBJECT' THEN payload::JSON
                 WHEN top = 'ARRAY' AND json_array_length(payload::JSON) = 1 THEN json_extract(payload::JSON, '$[0]') END AS doc
  FROM typed
)
SELECT pull_id, application_id, pulled_at,
       CASE WHEN payload IS NULL THEN 'null' WHEN top IS NULL THEN 'invalid_json' ELSE 'no_report' END AS reason,
       payload
FROM docs
WHERE doc IS NULL OR coalesce(json_type(doc, '$.data.consumerfullcredit'), '') <> 'OBJECT'
