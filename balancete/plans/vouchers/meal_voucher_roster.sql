-- uses: voucher_exclusions, union_terms, typed_occurrences, leave_return_dates
WITH eligible AS (
    SELECT DISTINCT ON (matricula)
        *,
        (
            SELECT least(coalesce(sum(vacation), 0), 30) FROM typed_occurrences
            WHERE matricula = employee.matricula
        ) AS vacation,
        (
            SELECT coalesce(min(days_to_cutoff), 0) FROM leave_return_dates
            WHERE matricula = employee.matricula
        ) AS leave_days
    FROM voucher_exclusions employee
    WHERE verdict = 'eligible'
    ORDER BY matricula, empresa NULLS LAST, titulo_do_cargo, sindicato
)
SELECT
    matricula, empresa, titulo_do_cargo, sindicato, valor_diario_sindicato,
    if(base_days < leave_days, 0, base_days - leave_days) AS dias_uteis,
    if(vacation = 0, 0, (base_days * vacation + 15) // 30)::INTEGER AS qtde_dias_ferias,
    leave_days AS qtde_dias_licenca
FROM eligible JOIN union_terms USING (sindicato)
