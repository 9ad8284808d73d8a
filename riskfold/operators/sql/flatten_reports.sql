-- Leaves of the scalar sections of each distinct report as raw text.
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
SELECT pull_id, application_id,
  json_extract_string(cfc, '$.accountrating.noofotheraccountsgood') AS noofotheraccountsgood,
  json_extract_string(cfc, '$.accountrating.noofretailaccountsgood') AS noofretailaccountsgood,
  json_extract_string(cfc, '$.accountrating.noofcreditcardaccountsgood') AS noofcreditcardaccountsgood,
  json_extract_string(cfc, '$.accountrating.noofpersonalloanaccountsgood') AS noofpersonalloanaccountsgood,
  json_extract_string(cfc, '$.accountrating.noofotheraccountsbad') AS noofotheraccountsbad,
  json_extract_string(cfc, '$.accountrating.noofretailaccountsbad') AS noofretailaccountsbad,
  json_extract_string(cfc, '$.accountrating.noofcreditcardaccountsbad') AS noofcreditcardaccountsbad,
  json_extract_string(cfc, '$.accountrating.noofpersonalloanaccountsbad') AS noofpersonalloanaccountsbad,
  json_extract_string(cfc, '$.guarantorcount.guarantorssecured') AS guarantorssecured,
  json_extract_string(cfc, '$.deliquencyinformation.monthsinarrears') AS monthsinarrears,
  json_extract_string(cfc, '$.deliquencyinformation.periodnum') AS periodnum,
  json_extract_string(cfc, '$.deliquencyinformation.subscribername') AS subscribername,
  json_extract_string(cfc, '$.personaldetailssummary.birthdate') AS birthdate,
  json_extract_string(cfc, '$.personaldetailssummary.gender') AS gender,
  json_extract_string(cfc, '$.personaldetailssummary.dependants') AS dependants,
  json_extract_string(cfc, '$.personaldetailssummary.residentialaddress1') AS residentialaddress1,
  json_extract_string(cfc, '$.personaldetailssummary.residentialaddress2') AS residentialaddress2,
  json_extract_string(cfc, '$.personaldetailssummary.cellularno') AS cellularno,
  json_extract_string(cfc, '$.personaldetailssummary.nationality') AS nationality,
  json_extract_string(cfc, '$.personaldetailssummary.employerdetail') AS employerdetail,
  json_extract_string(cfc, '$.personaldetailssummary.propertyownedtype') AS propertyownedtype
FROM reports
