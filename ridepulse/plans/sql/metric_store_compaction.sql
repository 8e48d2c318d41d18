WITH lines AS (
    SELECT split_part(object_key, '/', 1) AS prefix, unnest(string_split(body, chr(10))) AS line
    FROM metric_objects
    WHERE regexp_matches(object_key, '^(driver|passenger|location)-metrics-5min/part-')
)
SELECT prefix, line, count(*) AS copies FROM lines WHERE line <> '' GROUP BY ALL
