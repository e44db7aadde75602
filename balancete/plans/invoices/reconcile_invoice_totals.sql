-- uses: current_invoices, conform_items
SELECT
    chave_acesso,
    valor_nota_fiscal AS header_total,
    coalesce(n, 0) AS item_count,
    items_total,
    (valor_nota_fiscal - items_total)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN versions IS NULL THEN 'no_header'
        WHEN n IS NULL THEN 'no_items'
        WHEN valor_nota_fiscal IS NULL OR has_gap THEN 'unreadable'
        WHEN valor_nota_fiscal = items_total THEN 'balanced'
        ELSE 'differs'
    END AS finding
FROM current_invoices
FULL JOIN (
    SELECT
        chave_acesso,
        count(*) AS n,
        sum(valor_total)::DECIMAL(28, 2) AS items_total,
        bool_or(valor_total IS NULL) AS has_gap
    FROM (SELECT DISTINCT chave_acesso, numero_produto, valor_total FROM conform_items)
    WHERE chave_acesso IS NOT NULL
    GROUP BY 1
) USING (chave_acesso)
