SELECT upper(trim(descricao_produto, ' ')) AS product, count(*) AS estimated_rows
FROM nf_itens
WHERE product <> ''
GROUP BY product
QUALIFY estimated_rows * 500 >= sum(estimated_rows) OVER ()
