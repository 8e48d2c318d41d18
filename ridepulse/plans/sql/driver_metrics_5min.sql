-- Driver metrics per 5-minute event-time window over the trip history, in exact
-- decimal arithmetic (inputs at 12 decimal places), rounded half away from zero.
-- avg is computed in integer units of 1e-12 so no intermediate rounding occurs.
WITH t AS (
    SELECT driver_id,
           time_bucket(INTERVAL 5 MINUTE, start_time) AS window_start,
           duration_min AS a, distance_km AS d, price AS p,
           CASE WHEN isnan(duration_min) OR isinf(duration_min) THEN NULL ELSE duration_min END::DECIMAL(38, 12) AS a_dec,
           CASE WHEN isnan(distance_km) OR isinf(distance_km) THEN NULL ELSE distance_km END::DECIMAL(38, 12) AS d_dec,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END::DECIMAL(38, 12) AS p_dec
    FROM trip_log
    WHERE start_time IS NOT NULL
), g AS (
    SELECT driver_id, window_start, count(*) AS trip_count,
           CAST(sum(a_dec) * 1000000000000 AS HUGEINT) AS a_units, count(a_dec) AS a_n,
           bool_or(isnan(a)) AS a_nan, bool_or(a = 'inf'::DOUBLE) AS a_pinf, bool_or(a = '-inf'::DOUBLE) AS a_ninf,
           sum(d_dec) AS d_sum, bool_or(isnan(d)) AS d_nan, bool_or(d = 'inf'::DOUBLE) AS d_pinf, bool_or(d = '-inf'::DOUBLE) AS d_ninf,
           sum(p_dec) AS p_sum, bool_or(isnan(p)) AS p_nan, bool_or(p = 'inf'::DOUBLE) AS p_pinf, bool_or(p = '-inf'::DOUBLE) AS p_ninf
    FROM t
    GROUP BY driver_id, window_start
)
SELECT driver_id,
       trip_count,
       CASE WHEN a_nan OR (a_pinf AND a_ninf) THEN 'NaN'::DOUBLE
            WHEN a_pinf THEN 'inf'::DOUBLE WHEN a_ninf THEN '-inf'::DOUBLE
            WHEN a_n = 0 THEN NULL
            ELSE sign(a_units) * ((abs(a_units) * 100 + 500000000000 * a_n) // (1000000000000 * a_n)) / 100.0
       END AS avg_duration,
       CASE WHEN d_nan OR (d_pinf AND d_ninf) THEN 'NaN'::DOUBLE
            WHEN d_pinf THEN 'inf'::DOUBLE WHEN d_ninf THEN '-inf'::DOUBLE
            ELSE round(d_sum, 2)::DOUBLE END AS total_distance,
       CASE WHEN p_nan OR (p_pinf AND p_ninf) THEN 'NaN'::DOUBLE
            WHEN p_pinf THEN 'inf'::DOUBLE WHEN p_ninf THEN '-inf'::DOUBLE
            ELSE round(p_sum, 2)::DOUBLE END AS total_revenue,
       window_start,
       window_start + INTERVAL 5 MINUTE AS window_end
FROM g
