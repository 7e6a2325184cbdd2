SELECT DISTINCT * FROM paired_rows
