WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS invoices
    FROM (
        SELECT DISTINCT chave_acesso, upper(trim(descricao_produto, ' ')) AS product FROM nf_itens
    )
    WHERE product <> '' AND trim(chave_acesso, ' ') <> ''
)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS together,
    a.invoices AS invoices_a,
    b.invoices AS invoices_b,
    count(*) * (SELECT count(DISTINCT chave_acesso) FROM held) / (a.invoices * b.invoices) AS lift
FROM held a JOIN held b ON a.chave_acesso = b.chave_acesso AND a.product < b.product
GROUP BY a.product, b.product, a.invoices, b.invoices
HAVING count(*) >= 3
