-- uses: meal_voucher_roster, union_terms
SELECT
    empresa,
    estado,
    count(*) AS employees,
    count(*) - count(payable) AS unpriced_employees,
    coalesce(sum(payable), 0)::BIGINT AS payable_days,
    coalesce(sum(payable * valor_diario_sindicato), 0)::DECIMAL(28, 2) AS total_cost
FROM (
    SELECT
        roster.*,
        estado,
        CASE WHEN roster.valor_diario_sindicato IS NOT NULL AND dias_uteis IS NOT NULL
            THEN greatest(dias_uteis - qtde_dias_ferias, 0) END AS payable
    FROM meal_voucher_roster roster JOIN union_terms USING (sindicato)
)
GROUP BY empresa, estado
