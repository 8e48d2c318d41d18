-- Every stored passenger metric row: one per non-empty line of the committed data files
-- of prefix passenger-metrics-5min; window text in either stored format read as UTC.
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
