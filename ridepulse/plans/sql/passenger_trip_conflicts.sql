-- Every pair of overlapping trips of a passenger, counted for both.
WITH trips AS (
    SELECT passenger_id, trip_id, min(start_time) AS start_time, max(end_time) AS end_time
    FROM trip_log
    WHERE passenger_id IS NOT NULL AND trip_id IS NOT NULL AND end_time > start_time
    GROUP BY passenger_id, trip_id
)
SELECT own.passenger_id, own.trip_id, own.start_time, own.end_time, count(*) AS other_trips
FROM trips AS own
JOIN trips AS other
  ON own.passenger_id = other.passenger_id AND own.trip_id != other.trip_id
 AND own.start_time < other.end_time AND other.start_time < own.end_time
GROUP BY ALL
