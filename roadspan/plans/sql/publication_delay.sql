WITH first_published AS (
    SELECT topic, date_trunc('hour', min(arrived)) AS hour_start, epoch_us(min(arrived)) // 1000 - ts_ms_b AS delay_ms
    FROM result_fields
    WHERE topic <> 'traffic_stats' AND plate IS NOT NULL AND ts_ms_a IS NOT NULL AND ts_ms_b IS NOT NULL
    GROUP BY topic, plate, ts_ms_a, ts_ms_b
)
SELECT
    topic,
    hour_start,
    count(*) AS trips,
    list(delay_ms ORDER BY delay_ms)[(50 * count(*) + 99) // 100] AS p50_ms,
    list(delay_ms ORDER BY delay_ms)[(95 * count(*) + 99) // 100] AS p95_ms,
    max(delay_ms) AS max_ms
FROM first_published
GROUP BY 1, 2
