-- Earliest and latest trip start and the number of rows that have one.
SELECT min(start_time) AS first_start_time, max(start_time) AS last_start_time,
       count(start_time) AS trip_rows
FROM trip_log
