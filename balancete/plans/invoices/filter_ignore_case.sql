-- uses: conform_headers
SELECT chave_acesso, data_emissao, razao_social_emitente, municipio_emitente, valor_nota_fiscal
FROM conform_headers
WHERE upper(municipio_emitente) = upper('São Paulo')
