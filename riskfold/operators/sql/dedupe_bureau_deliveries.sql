-- One row per pull id (copies are identical).
SELECT DISTINCT * FROM bureau_reports
