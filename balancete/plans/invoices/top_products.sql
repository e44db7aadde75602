-- uses: conform_items
SELECT
    codigo_ncm_sh,
    row_number() OVER (PARTITION BY codigo_ncm_sh ORDER BY sum(valor_total) DESC, product)::INTEGER
        AS place,
    product,
    sum(valor_total)::DECIMAL(28, 2) AS revenue,
    sum(quantidade)::DECIMAL(28, 4) AS quantity,
    revenue::DOUBLE / quantity::DOUBLE AS average_price,
    count(DISTINCT chave_acesso) AS invoice_count
FROM (SELECT *, upper(trim(descricao_produto, ' ')) AS product FROM conform_items)
WHERE codigo_ncm_sh || product IS NOT NULL AND valor_total IS NOT NULL AND quantidade > 0
GROUP BY codigo_ncm_sh, product
QUALIFY place <= 5
