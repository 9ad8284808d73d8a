-- Distinct report pulls with the entry count of each normalised history list.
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
SELECT pull_id, application_id, pulled_at,
  CAST(CASE json_type(cfc, '$.telephonehistory')
      WHEN 'ARRAY' THEN json_array_length(cfc, '$.telephonehistory')
      WHEN 'OBJECT' THEN CASE WHEN len(json_keys(json_extract(cfc, '$.telephonehistory'))) > 0 THEN 1 ELSE 0 END
      ELSE 0 END AS INTEGER) AS n_telephone,
  CAST(CASE json_type(cfc, '$.employmenthistory')
      WHEN 'ARRAY' THEN json_array_length(cfc, '$.employmenthistory')
      WHEN 'OBJECT' THEN CASE WHEN len(json_keys(json_extract(cfc, '$.employmenthistory'))) > 0 THEN 1 ELSE 0 END
      ELSE 0 END AS INTEGER) AS n_employment,
  CAST(CASE json_type(cfc, '$.enquiryhistorytop')
      WHEN 'ARRAY' THEN json_array_length(cfc, '$.enquiryhistorytop')
      WHEN 'OBJECT' THEN CASE WHEN len(json_keys(json_extract(cfc, '$.enquiryhistorytop'))) > 0 THEN 1 ELSE 0 END
      ELSE 0 END AS INTEGER) AS n_enquiries,
  CAST(CASE json_type(cfc, '$.creditagreementsummary')
      WHEN 'ARRAY' THEN json_array_length(cfc, '$.creditagreementsummary')
      WHEN 'OBJECT' THEN CASE WHEN len(json_keys(json_extract(cfc, '$.creditagreementsummary'))) > 0 THEN 1 ELSE 0 END
      ELSE 0 END AS INTEGER) AS n_agreements
FROM reports
