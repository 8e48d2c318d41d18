-- Stored windows of the partner fleet's driver, no time bounds.
WITH s AS (
    WITH lines AS (
        SELECT unnest(string_split(body, chr(10))) AS line
        FROM metric_objects
        WHERE starts_with(object_key, 'driver-metrics-5min/part-')
    )
    SELECT line->>'$.driver_id' AS driver_id,
           (line->>'$.trip_count')::BIGINT AS trip_count,
           (line->>'$.avg_duration')::DOUBLE AS avg_duration, (line->>'$.total_distance')::DOUBLE AS total_distance, (line->>'$.total_revenue')::DOUBLE AS total_revenue,
           timezone('UTC', strptime(line->>'$.window_start', ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%g'])) AS window_start,
           timezone('UTC', strptime(line->>'$.window_end', ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%g'])) AS window_end
    FROM lines
    WHERE line <> ''
)
SELECT * FROM s WHERE driver_id = 'D9000017'
