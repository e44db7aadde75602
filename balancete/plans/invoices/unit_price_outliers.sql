-- uses: conform_items
SELECT
    chave_acesso, numero_produto, product, unit, valor_unitario,
    quantile_disc(valor_unitario, 0.5) OVER peers AS median_price,
    count(*) OVER peers AS peer_count
FROM (
    SELECT *, upper(trim(descricao_produto, ' ')) AS product, upper(trim(unidade, ' ')) AS unit
    FROM conform_items
)
WHERE product IS NOT NULL AND unit IS NOT NULL AND valor_unitario > 0
WINDOW peers AS (PARTITION BY product, unit)
QUALIFY peer_count >= 10
    AND (valor_unitario > 5 * median_price OR 5 * valor_unitario < median_price)
