-- The trip history, every row as stored.
SELECT * FROM trip_log
