-- uses: typed_occurrences
SELECT employee.matricula, empresa, situacao, facts.*
FROM rh_ativos employee, LATERAL (
    SELECT
        min(hired_on) AS data_admissao,
        max(left_on) AS data_demissao,
        TRY_CAST(coalesce(sum(vacation), 0) AS BIGINT) AS dias_ferias,
        count(*) FILTER (planilha = 'afastamentos') AS leave_rows,
        count(*) FILTER (planilha = 'exterior') > 0 AS abroad
    FROM typed_occurrences
    WHERE matricula = employee.matricula
) facts
