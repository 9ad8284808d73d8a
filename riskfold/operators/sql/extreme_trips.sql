-- The literal two-window form: every valid stored row ranked twice.
WITH v AS (
  SELECT * FROM bike_trips
  WHERE end_station_name IS NOT NULL AND end_station_name NOT IN ('Missing', 'Stolen')
    AND start_station_id IS NOT NULL
    AND start_station_id <> TRY_CAST(NULLIF(regexp_extract(end_station_id, '^\s*([+-]?\d+)\s*$', 1), '') AS INTEGER)
), numbered AS (
  SELECT *, row_number() OVER () AS copy_no FROM v
), ranked AS (
  SELECT *,
    CAST(row_number() OVER (ORDER BY duration_minutes DESC NULLS LAST, start_time ASC, trip_id ASC, copy_no) AS INTEGER) AS rt_longest,
    CAST(row_number() OVER (ORDER BY duration_minutes ASC NULLS LAST, start_time ASC, trip_id ASC, copy_no) AS INTEGER) AS rt_shortest
  FROM numbered
)
SELECT trip_id, bike_id, rider_type, start_time, end_time, duration_minutes, start_station_id,
       start_station_name, end_station_id, end_station_name, ingested_at, rt_longest, rt_shortest
FROM ranked
WHERE rt_longest = 1 OR rt_shortest = 1
