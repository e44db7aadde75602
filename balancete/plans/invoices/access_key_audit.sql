-- uses: header_parties
WITH keyed AS (
    SELECT
        *,
        chave_acesso SIMILAR TO '\d{44}' AS well_formed,
        list_sum([TRY_CAST(chave_acesso[43 - i] AS INTEGER) * (2 + i % 8) FOR i IN range(43)]) % 11
            AS rest
    FROM header_parties
)
SELECT chave_acesso, finding, count(*) AS header_rows
FROM (
    SELECT chave_acesso, 'malformed' AS finding FROM keyed WHERE NOT well_formed
    UNION ALL
    SELECT chave_acesso, unnest([
        if(chave_acesso[44] <> if(rest < 2, 0, 11 - rest)::VARCHAR, 'check_digit', NULL),
        if(chave_acesso[3:6] <> strftime(data_emissao, '%y%m'), 'month_differs', NULL),
        if(
            chave_acesso[7:20] <> issuer AND cpf_cnpj_emitente NOT LIKE '%*%',
            'issuer_differs', NULL
        ),
        if(
            TRY_CAST(chave_acesso[23:25] AS INTEGER)
                <> TRY_CAST(regexp_extract(serie, '^ *(\d+) *$', 1) AS INTEGER),
            'series_differs', NULL
        ),
        if(
            TRY_CAST(chave_acesso[26:34] AS INTEGER)
                <> TRY_CAST(regexp_extract(numero, '^ *(\d+) *$', 1) AS INTEGER),
            'number_differs', NULL
        )
    ])
    FROM keyed
    WHERE well_formed
)
WHERE finding IS NOT NULL
GROUP BY ALL
