SELECT 'raw' AS stage, count(*) AS row_count FROM delivered
UNION ALL SELECT 'standardized', count(*) FROM standardized
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'master', count(*) FROM clean
