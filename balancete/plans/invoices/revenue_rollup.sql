-- uses: conform_headers
SELECT
    CASE grouping(uf, municipio) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS grain,
    uf,
    municipio,
    count(*) AS invoice_count,
    sum(valor_nota_fiscal)::DECIMAL(28, 2) AS revenue,
    max(valor_nota_fiscal) AS largest
FROM (
    SELECT *, upper(trim(uf_emitente, ' ')) AS uf, upper(trim(municipio_emitente, ' ')) AS municipio
    FROM conform_headers
)
GROUP BY ROLLUP (uf, municipio)
