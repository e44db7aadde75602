-- uses: conform_register
SELECT
    id,
    status,
    strftime(data_emissao, '%d/%m/%Y') AS data_br,
    if(valor_total < 0, '-', '') || 'R$' || chr(160)
        || replace(format('{:,}', floor(abs(valor_total))::BIGINT), ',', '.')
        || ',' || right(valor_total::VARCHAR, 2) AS valor_brl,
    tipo_despesa,
    cnpj
FROM conform_register
