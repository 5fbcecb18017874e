-- The rows that staging and each table built from it cover on each day.
SELECT table_name, day, rows_covered FROM ${fresh_inventory}
UNION ALL
SELECT 'daily_load', day, count(*) FROM ${turns} GROUP BY day
