-- uses: conform_register
SELECT
    date_trunc('month', data_emissao)::DATE AS expense_month,
    nullif(trim(strip_accents(upper(tipo_despesa)), ' '), '') AS category,
    count(*) AS expense_count,
    count(*) - count(valor_total) AS unpriced_count,
    coalesce(sum(valor_total) FILTER (status = 'PROCESSADO'), 0)::DECIMAL(28, 2) AS reviewed_total,
    (coalesce(sum(valor_total), 0) - reviewed_total)::DECIMAL(28, 2) AS open_total
FROM conform_register
GROUP BY 1, 2
