-- uses: conform_headers, conform_items
SELECT
    conform_headers.*, numero_produto, descricao_produto, codigo_ncm_sh, ncm_sh, cfop, quantidade,
    unidade, valor_unitario, valor_total
FROM conform_headers JOIN conform_items USING (chave_acesso)
