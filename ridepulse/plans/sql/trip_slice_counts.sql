-- Trips per 5-minute slice anchored at the first trip start, empty slices included.
WITH e AS (
    SELECT min(start_time) AS t0, max(start_time) AS t1 FROM trip_log
), k AS (
    SELECT unnest(range(0, (epoch_us(t1) - epoch_us(t0)) // 300000000 + 1)) AS slice_index, t0
    FROM e WHERE t0 IS NOT NULL
), c AS (
    SELECT (epoch_us(l.start_time) - epoch_us(e.t0)) // 300000000 AS slice_index, count(*) AS n
    FROM trip_log l, e WHERE l.start_time IS NOT NULL GROUP BY 1
)
SELECT k.slice_index,
       k.t0 + to_microseconds(k.slice_index * 300000000) AS slice_start,
       k.t0 + to_microseconds((k.slice_index + 1) * 300000000) AS slice_end,
       coalesce(c.n, 0)::BIGINT AS trip_count
FROM k LEFT JOIN c USING (slice_index)
