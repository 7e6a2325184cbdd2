SELECT
    band::INTEGER AS up_to_kmh,
    count(plate) AS trips,
    trips / nullif(sum(trips) OVER (), 0) AS share,
    sum(trips) OVER (ORDER BY band) / nullif(sum(trips) OVER (), 0) AS cumulative_share
FROM generate_series(30, 200, 5) bands(band)
LEFT JOIN distinct_trips ON band = greatest(30, least(200, ceil(avg_speed_kmh / 5) * 5))
GROUP BY band
