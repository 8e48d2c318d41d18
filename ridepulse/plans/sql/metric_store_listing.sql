-- Committed data files (<prefix>/part-...) of the metric bucket with non-empty line counts.
SELECT split_part(object_key, '/', 1) AS prefix, object_key, size,
       len(list_filter(string_split(body, chr(10)), lambda x: x <> ''))::BIGINT AS line_count
FROM metric_objects
WHERE regexp_matches(object_key, '^[^/]*/part-')
