WITH moves AS (
    SELECT start_location_id AS location_id, start_time AS time, 1 AS departures, 0 AS arrivals FROM trip_log
    UNION ALL
    SELECT end_location_id, end_time, 0, 1 FROM trip_log
), flow AS (
    SELECT location_id, time_bucket(INTERVAL 5 MINUTES, time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
           sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals
    FROM moves WHERE location_id IS NOT NULL AND time IS NOT NULL
    GROUP BY ALL
)
SELECT location_id, window_start, window_start + INTERVAL 5 MINUTES AS window_end, departures, arrivals,
       sum(arrivals - departures) OVER (PARTITION BY location_id ORDER BY window_start)::BIGINT AS balance
FROM flow
