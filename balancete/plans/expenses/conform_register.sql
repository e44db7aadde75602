SELECT
    id,
    tipo_despesa,
    cnpj,
    CASE WHEN trim(data_emissao, ' ') SIMILAR TO '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})'
        THEN try_strptime(data_emissao, ['%Y-%m-%d', '%d/%m/%Y'])
    END::DATE AS data_emissao,
    CASE WHEN trim(valor_total, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN TRY_CAST(trim(valor_total, ' ') AS DECIMAL(18, 2)) END AS valor_total,
    if(status = 'PEDENTE', 'PENDENTE', status) AS status,
    imagem_hash
FROM invoice_register
