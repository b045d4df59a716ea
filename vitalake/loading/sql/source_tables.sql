SELECT table_name, list(column_name ORDER BY ordinal_position) AS column_names FROM ${source_columns} GROUP BY ALL
