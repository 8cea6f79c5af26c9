SELECT column_name, count(value) AS non_null_rows, count(DISTINCT value) AS distinct_values
FROM report_columns
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_dataset)
    ON COLUMNS(*) INTO NAME column_name VALUE value
) USING (column_name)
GROUP BY ALL
