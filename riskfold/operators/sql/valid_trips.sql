-- Valid trips: named end station other than exactly 'Missing'/'Stolen', both station
-- ids known, end id a plain integer (white space allowed) different from the start id.
SELECT *
FROM bike_trips
WHERE end_station_name IS NOT NULL
  AND end_station_name NOT IN ('Missing', 'Stolen')
  AND start_station_id IS NOT NULL
  AND TRY_CAST(NULLIF(regexp_extract(end_station_id, '^\s*([+-]?\d+)\s*$', 1), '') AS INTEGER) IS NOT NULL
  AND start_station_id <> TRY_CAST(NULLIF(regexp_extract(end_station_id, '^\s*([+-]?\d+)\s*$', 1), '') AS INTEGER)
