WITH trips AS (
    SELECT driver_id, start_time, end_time,
           max(end_time) OVER (PARTITION BY driver_id ORDER BY start_time, end_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM trip_log
    WHERE driver_id IS NOT NULL AND end_time > start_time
), numbered AS (
    SELECT *, count(*) FILTER (WHERE busy_until IS NULL OR busy_until < start_time)
                  OVER (PARTITION BY driver_id ORDER BY start_time, end_time
                        ROWS UNBOUNDED PRECEDING) AS stretch
    FROM trips
), stretches AS (
    SELECT driver_id, min(start_time) AS busy_start, max(end_time) AS busy_end, count(*) AS trip_count
    FROM numbered GROUP BY driver_id, stretch
)
SELECT *, lag(busy_end) OVER (PARTITION BY driver_id ORDER BY busy_start) AS idle_since
FROM stretches
