-- The limit that applies from each instant on, beginning with the default.
SELECT -1 AS from_us, 110::DOUBLE AS limit_kmh
UNION ALL
SELECT epoch_us(valid_from), arg_max(limit_kmh, change_id) FROM limit_changes WHERE limit_kmh IS NOT NULL GROUP BY 1
