WITH unions AS (
    SELECT
        sindicato,
        upper(trim(sindicato, ' ')) AS union_name,
        CASE
            WHEN union_name LIKE 'SINDPD SP%' THEN 'São Paulo'
            WHEN union_name LIKE 'SINDPPD RS%' THEN 'Rio Grande do Sul'
            WHEN union_name LIKE 'SITEPD PR%' THEN 'Paraná'
            WHEN union_name LIKE 'SINDPD RJ%' THEN 'Rio de Janeiro'
        END AS estado,
        count(*) AS employee_rows
    FROM rh_ativos
    WHERE trim(sindicato, ' ') <> ''
    GROUP BY sindicato
)
SELECT
    sindicato,
    estado,
    (
        SELECT max(TRY_CAST(valor AS DECIMAL(18, 2)))
        FROM rh_bases base
        WHERE planilha = 'base_sindicato_x_valor'
            AND upper(trim(base.estado, ' ')) = upper(unions.estado)
            AND trim(valor, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    ) AS valor_diario_sindicato,
    (
        SELECT max(TRY_CAST(regexp_extract(dias_uteis, '^ *(\d+) *$', 1) AS INTEGER))
        FROM rh_bases base
        WHERE planilha = 'base_dias_uteis' AND upper(trim(base.sindicato, ' ')) = union_name
    ) AS base_days,
    employee_rows
FROM unions
