-- uses: typed_occurrences, voucher_exclusions
SELECT
    matricula,
    if(count(DISTINCT rh_ativos) > 1, 'conflicting_employee', 'repeated_employee') AS issue
FROM rh_ativos
WHERE trim(matricula, ' ') <> ''
GROUP BY matricula
HAVING count(*) > 1
UNION
SELECT matricula, 'unknown_employee' FROM typed_occurrences ANTI JOIN rh_ativos USING (matricula)
UNION
SELECT matricula, 'vacation_and_leave'
FROM typed_occurrences
GROUP BY matricula
HAVING bool_or(planilha = 'ferias') AND bool_or(planilha = 'afastamentos')
UNION
SELECT matricula, 'paid_after_leaving'
FROM voucher_exclusions JOIN typed_occurrences USING (matricula)
WHERE verdict = 'eligible' AND left_on < DATE '2025-05-15'
