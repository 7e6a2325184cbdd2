SELECT * FROM distinct_detections
EXCEPT SELECT plate, 'A', ts_ms_a FROM paired_rows
EXCEPT SELECT plate, 'B', ts_ms_b FROM paired_rows
