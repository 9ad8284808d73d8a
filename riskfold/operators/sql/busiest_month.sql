-- Month with the most valid trips; ties to the earliest month.
WITH v AS (
  SELECT * FROM bike_trips
  WHERE end_station_name IS NOT NULL AND end_station_name NOT IN ('Missing', 'Stolen')
    AND start_station_id IS NOT NULL
    AND start_station_id <> TRY_CAST(NULLIF(regexp_extract(end_station_id, '^\s*([+-]?\d+)\s*$', 1), '') AS INTEGER)
)
SELECT strftime(start_time, '%Y-%m') AS year_month, COUNT(*) AS trip_count
FROM v GROUP BY 1
ORDER BY 2 DESC, 1 ASC
LIMIT 1
