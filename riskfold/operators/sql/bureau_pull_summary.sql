-- Per application: distinct pulls, usable reports, rejections by reason and pull times.
WITH pulls AS (
  SELECT DISTINCT pull_id, application_id, pulled_at, payload FROM bureau_reports
), typed AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload::JSON) END AS top FROM pulls
), docs AS (
  SELECT *, CASE WHEN top = 'OBJECT' THEN payload::JSON
                 WHEN top = 'ARRAY' AND json_array_length(payload::JSON) = 1 THEN json_extract(payload::JSON, '$[0]') END AS doc
  FROM typed
), classified AS (
  SELECT application_id, pulled_at, coalesce(json_type(doc, '$.data.consumerfullcredit') = 'OBJECT', false) AS is_report,
         CASE WHEN payload IS NULL THEN 'null' WHEN top IS NULL THEN 'invalid_json' ELSE 'no_report' END AS reason
  FROM docs
)
SELECT application_id, CAST(count(*) AS BIGINT) AS pulls, CAST(count_if(is_report) AS BIGINT) AS reports,
  CAST(count_if(NOT is_report AND reason = 'null') AS BIGINT) AS null_payloads,
  CAST(count_if(NOT is_report AND reason = 'invalid_json') AS BIGINT) AS invalid_payloads,
  CAST(count_if(NOT is_report AND reason = 'no_report') AS BIGINT) AS non_report_payloads,
  min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at,
  max(CASE WHEN is_report THEN pulled_at END) AS last_report_pulled_at
FROM classified GROUP BY application_id
