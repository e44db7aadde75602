-- uses: conform_headers, conform_items
WITH raw_cells AS (
    SELECT 'nf_cabecalho' AS table_name, *
    FROM nf_cabecalho UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'nf_itens', * FROM nf_itens UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT 'nf_cabecalho' AS table_name, *
    FROM (SELECT count(COLUMNS(*)) FROM conform_headers) UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'nf_itens', *
    FROM (SELECT count(COLUMNS(*)) FROM conform_items) UNPIVOT (n FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(present) AS row_count,
    count(present) - count(filled) AS blank_count,
    count(filled) - any_value(n) AS unreadable_count,
    count(DISTINCT filled) AS distinct_count,
    max(length(filled))::INTEGER AS max_length
FROM typed
LEFT JOIN (
    SELECT *, true AS present, if(trim(cell, ' ') = '', NULL, cell) AS filled FROM raw_cells
) USING (table_name, column_name)
GROUP BY 1, 2
