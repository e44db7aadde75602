-- The occurrences that belong to somebody, with typed dates and days.
SELECT
    matricula,
    planilha,
    CASE WHEN planilha = 'admissao_abril'
            AND trim(data_admissao, ' ')
                SIMILAR TO '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( \d\d:\d\d:\d\d)?'
        THEN try_strptime(data_admissao, ['%Y-%m-%d %X', '%d/%m/%Y %X', '%Y-%m-%d', '%d/%m/%Y'])
    END::DATE AS hired_on,
    CASE WHEN planilha = 'desligados'
            AND trim(data_demissao, ' ')
                SIMILAR TO '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( \d\d:\d\d:\d\d)?'
        THEN try_strptime(data_demissao, ['%Y-%m-%d %X', '%d/%m/%Y %X', '%Y-%m-%d', '%d/%m/%Y'])
    END::DATE AS left_on,
    upper(trim(comunicado_de_desligamento, ' ')) AS notice,
    CASE WHEN planilha = 'ferias'
        THEN TRY_CAST(regexp_extract(dias_ferias, '^ *(\d+) *$', 1) AS HUGEINT) END AS vacation
FROM rh_ocorrencias
WHERE trim(matricula, ' ') <> ''
