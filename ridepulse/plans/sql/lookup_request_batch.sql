-- Every logged lookup answered: one row per (request, stored row it returns).
WITH d AS (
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
), p AS (
    WITH lines AS (
        SELECT unnest(string_split(body, chr(10))) AS line
        FROM metric_objects
        WHERE starts_with(object_key, 'passenger-metrics-5min/part-')
    )
    SELECT line->>'$.passenger_id' AS passenger_id,
           (line->>'$.trip_count')::BIGINT AS trip_count,
           (line->>'$.avg_duration')::DOUBLE AS avg_duration, (line->>'$.total_distance')::DOUBLE AS total_distance, (line->>'$.total_spent')::DOUBLE AS total_spent,
           timezone('UTC', strptime(line->>'$.window_start', ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%g'])) AS window_start,
           timezone('UTC', strptime(line->>'$.window_end', ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%g'])) AS window_end
    FROM lines
    WHERE line <> ''
), l AS (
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
), r AS (
    SELECT *, (CASE WHEN start_param IS NULL OR start_param = '' THEN NULL WHEN regexp_full_match(start_param, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?)?$') THEN timezone('UTC', TRY_CAST(replace(rtrim(start_param, 'Z'), 'T', ' ') AS TIMESTAMP)) END) AS lo, (CASE WHEN end_param IS NULL OR end_param = '' THEN NULL WHEN regexp_full_match(end_param, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?)?$') THEN timezone('UTC', TRY_CAST(replace(rtrim(end_param, 'Z'), 'T', ' ') AS TIMESTAMP)) END) AS hi
    FROM lookup_requests
), q AS (
    SELECT *, (start_param IS NULL OR start_param = '' OR lo IS NOT NULL)
              AND (end_param IS NULL OR end_param = '' OR hi IS NOT NULL) AS valid
    FROM r
)
SELECT q.request_id, q.route, d.driver_id AS entity_id, NULL::INTEGER AS start_location_id,
       NULL::INTEGER AS end_location_id, d.window_start, d.window_end, d.trip_count,
       d.avg_duration AS avg_value, d.total_distance, d.total_revenue AS total_amount
FROM q JOIN d ON q.route = 'driver' AND q.valid AND d.driver_id = q.entity_id
     AND (q.lo IS NULL OR d.window_start >= q.lo) AND (q.hi IS NULL OR d.window_end <= q.hi)
UNION ALL
SELECT q.request_id, q.route, p.passenger_id, NULL::INTEGER, NULL::INTEGER, p.window_start,
       p.window_end, p.trip_count, p.avg_duration, p.total_distance, p.total_spent
FROM q JOIN p ON q.route = 'passenger' AND q.valid AND p.passenger_id = q.entity_id
     AND (q.lo IS NULL OR p.window_start >= q.lo) AND (q.hi IS NULL OR p.window_end <= q.hi)
UNION ALL
SELECT q.request_id, q.route, NULL::VARCHAR, l.start_location_id, l.end_location_id,
       l.window_start, l.window_end, l.trip_count, l.avg_distance, NULL::DOUBLE, l.total_revenue
FROM q JOIN l ON q.route = 'location' AND q.valid
     AND (q.start_location_id IS NULL OR l.start_location_id = q.start_location_id)
     AND (q.end_location_id IS NULL OR l.end_location_id = q.end_location_id)
     AND (q.lo IS NULL OR l.window_start >= q.lo) AND (q.hi IS NULL OR l.window_end <= q.hi)
