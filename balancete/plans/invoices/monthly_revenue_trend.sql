-- uses: current_invoices
WITH billed AS (
    SELECT
        uf_emitente,
        date_trunc('month', data_emissao)::DATE AS issue_month,
        count(*) AS invoice_count,
        coalesce(sum(valor_nota_fiscal), 0)::DECIMAL(28, 2) AS revenue
    FROM current_invoices
    WHERE NOT cancelled AND data_emissao IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    billed.*,
    sum(billed.revenue) OVER (
        PARTITION BY billed.uf_emitente ORDER BY billed.issue_month
    )::DECIMAL(28, 2) AS running_revenue,
    billed.revenue::DOUBLE / nullif(earlier.revenue, 0)::DOUBLE - 1 AS growth
FROM billed
LEFT JOIN billed earlier
    ON earlier.uf_emitente IS NOT DISTINCT FROM billed.uf_emitente
    AND earlier.issue_month + INTERVAL 1 MONTH = billed.issue_month
