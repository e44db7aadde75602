-- uses: conform_headers
WITH flow AS (
    SELECT
        upper(trim(uf_emitente, ' ')) AS origin,
        upper(trim(uf_destinatario, ' ')) AS destination,
        count(*) AS invoice_count,
        coalesce(sum(valor_nota_fiscal), 0)::DECIMAL(28, 2) AS revenue
    FROM conform_headers
    WHERE uf_emitente IS NOT NULL AND uf_destinatario IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    flow.*,
    flow.revenue::DOUBLE / nullif(sum(flow.revenue) OVER (PARTITION BY flow.origin), 0)::DOUBLE
        AS origin_share,
    (flow.revenue - coalesce(back.revenue, 0))::DECIMAL(28, 2) AS net_revenue
FROM flow LEFT JOIN flow back ON back.origin = flow.destination AND back.destination = flow.origin
