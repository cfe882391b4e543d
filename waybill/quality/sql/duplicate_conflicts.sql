SELECT table_name, key_value, copies, versions,
       coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (texts > 1), '') AS differing_columns
FROM (SELECT table_name, key_value, column_name, column_no, count(*) AS copies, count(DISTINCT record) AS versions,
             count(DISTINCT [text]) AS texts
      FROM export_cells
      WHERE key_value IS NOT NULL
      GROUP BY ALL)
WHERE copies > 1
GROUP BY table_name, key_value, copies, versions
