-- One row per trip id (copies are identical).
SELECT DISTINCT * FROM bike_trips
