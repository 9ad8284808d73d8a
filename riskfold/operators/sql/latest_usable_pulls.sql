-- Per application: the latest usable report pull (ties to the greatest pull id), its time and the usable pull count.
WITH pulls AS (
  SELECT DISTINCT pull_id, application_id, pulled_at, payload FROM bureau_reports
), typed AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload::JSON) END AS top FROM pulls
), docs AS (
  SELECT *, CASE WHEN top = 'OBJECT' THEN payload::JSON
                 WHEN top = 'ARRAY' AND json_array_length(payload::JSON) = 1 THEN json_extract(payload::JSON, '$[0]') END AS doc
  FROM typed
), reports AS (
  SELECT pull_id, application_id, pulled_at FROM docs WHERE json_type(doc, '$.data.consumerfullcredit') = 'OBJECT'
)
SELECT application_id, arg_max(pull_id, (pulled_at, pull_id)) AS pull_id, max(pulled_at) AS pulled_at,
       CAST(count(DISTINCT pull_id) AS BIGINT) AS usable_pulls
FROM reports GROUP BY application_id
