SELECT
    matricula,
    unnamed_3 AS note,
    CASE WHEN lower(trim(note, ' ')) LIKE 'retorno%' AND regexp_matches(note, '\d\d/\d\d *$')
        THEN try_strptime(right(trim(note, ' '), 5) || '/2025', '%d/%m/%Y')::DATE
    END AS data_retorno,
    CASE WHEN data_retorno < DATE '2025-05-15'
        THEN (DATE '2025-05-15' - data_retorno)::INTEGER
    END AS days_to_cutoff
FROM rh_ocorrencias
WHERE planilha = 'afastamentos'
