SELECT
    chave_acesso,
    coalesce(headers.n, 0) AS header_rows,
    coalesce(items.n, 0) AS item_rows,
    coalesce(headers.n * items.n, 0) AS quantidade_itens
FROM (SELECT chave_acesso, count(*) AS n FROM nf_cabecalho GROUP BY 1) headers
FULL JOIN (SELECT chave_acesso, count(*) AS n FROM nf_itens GROUP BY 1) items USING (chave_acesso)
WHERE trim(chave_acesso, ' ') <> ''
