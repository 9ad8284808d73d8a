-- Mean non-null duration and valid row count per three-letter weekday.
WITH v AS (
  SELECT * FROM bike_trips
  WHERE end_station_name IS NOT NULL AND end_station_name NOT IN ('Missing', 'Stolen')
    AND start_station_id IS NOT NULL
    AND start_station_id <> TRY_CAST(NULLIF(regexp_extract(end_station_id, '^\s*([+-]?\d+)\s*$', 1), '') AS INTEGER)
)
SELECT strftime(start_time, '%a') AS day_of_week,
       AVG(duration_minutes) AS avg_trip_duration_minutes,
       COUNT(*) AS trip_count
FROM v GROUP BY 1
