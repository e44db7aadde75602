-- uses: typed_occurrences, leave_return_dates
SELECT DISTINCT
    matricula, empresa, titulo_do_cargo, sindicato,
    CASE
        WHEN coalesce(trim(matricula, ' '), '') = '' THEN 'no_id'
        WHEN coalesce(trim(sindicato, ' '), '') = '' THEN 'no_union'
        WHEN matricula IN (SELECT matricula FROM leave_return_dates WHERE days_to_cutoff IS NULL)
            THEN 'on_leave'
        WHEN matricula IN (SELECT matricula FROM typed_occurrences WHERE planilha = 'exterior')
            THEN 'abroad'
        WHEN coalesce(trim(titulo_do_cargo, ' '), '') = '' OR regexp_matches(
            strip_accents(upper(titulo_do_cargo)),
            '(^|[^A-Z0-9])(ESTAGIARIO|ESTAGIARIA|APRENDIZ|DIRETOR|DIRETORA)($|[^A-Z0-9])'
        ) THEN 'job_title'
        WHEN matricula IN (
            SELECT matricula FROM typed_occurrences WHERE left_on >= '2025-05-15' AND notice = 'OK'
        ) THEN 'terminated'
        ELSE 'eligible'
    END AS verdict
FROM rh_ativos
