-- uses: cnpj_checks
SELECT source, found.tax_id, valid, count(*) AS row_count
FROM (
    SELECT 'emitente' AS source, cpf_cnpj_emitente AS tax_id FROM nf_cabecalho
    UNION ALL SELECT 'destinatario', cnpj_destinatario FROM nf_cabecalho
    UNION ALL SELECT 'register', cnpj FROM invoice_register
) found
JOIN cnpj_checks ON cnpj_checks.tax_id IS NOT DISTINCT FROM found.tax_id
GROUP BY ALL
