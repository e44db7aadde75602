-- uses: conform_headers
SELECT
    uf_emitente,
    sum(valor_nota_fiscal)::DECIMAL(28, 2) AS soma_nota_fiscal,
    max(valor_nota_fiscal) AS maior_valor_nota_fiscal
FROM conform_headers
GROUP BY uf_emitente
