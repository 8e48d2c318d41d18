-- Stored origin-destination windows leaving zone 17, any destination, no time bounds.
WITH s AS (
    WITH lines AS (
        SELECT unnest(string_split(body, chr(10))) AS line
        FROM metric_objects
        WHERE starts_with(object_key, 'location-metrics-5min/part-')
    )
    SELECT (line->>'$.start_location_id')::INTEGER AS start_location_id, (line->>'$.end_location_id')::INTEGER AS end_location_id,
           (line->>'$.trip_count')::BIGINT AS trip_count,
           (line->>'$.avg_distance')::DOUBLE AS avg_distance, (line->>'$.total_revenue')::DOUBLE AS total_revenue,
           timezone('UTC', strptime(line->>'$.window_start', ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%g'])) AS window_start,
           timezone('UTC', strptime(line->>'$.window_end', ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%g'])) AS window_end
    FROM lines
    WHERE line <> ''
)
SELECT * FROM s WHERE start_location_id = 17
