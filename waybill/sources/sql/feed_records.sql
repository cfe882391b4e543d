-- One row per line of a response. The header's row has line number 1 and no day or rate of its own.
SELECT file_name, fetched_at, upper(currency) AS currency, line_no,
       list_position(first(cells) OVER response, 'TIME_PERIOD') AS day_at,
       list_position(first(cells) OVER response, 'OBS_VALUE') AS rate_at,
       TRY_CAST(regexp_extract(cells[day_at], '^\d{4}-\d\d-\d\d$') AS DATE) AS rate_date,
       TRY_CAST(regexp_extract(cells[rate_at], '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)
           AS rate_per_eur
FROM (
    SELECT *, [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
               FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM (
        SELECT file_name, fetched_at, currency, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, [l FOR l IN regexp_split_to_array(payload, '\r?\n') IF regexp_matches(l, '\S')] AS lines
              FROM rate_feed_files)
    )
)
WINDOW response AS (PARTITION BY file_name ORDER BY line_no)
