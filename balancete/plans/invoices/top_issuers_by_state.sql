-- uses: header_parties
WITH sales AS (
    SELECT
        upper(trim(uf_emitente, ' ')) AS uf, issuer, razao_social_emitente, valor_nota_fiscal,
        count(razao_social_emitente) OVER (PARTITION BY uf, issuer, razao_social_emitente) AS uses
    FROM header_parties
    WHERE issuer IS NOT NULL AND uf_emitente IS NOT NULL AND valor_nota_fiscal IS NOT NULL
)
SELECT
    uf,
    row_number() OVER (PARTITION BY uf ORDER BY sum(valor_nota_fiscal) DESC, issuer)::INTEGER
        AS place,
    issuer,
    first(razao_social_emitente ORDER BY uses DESC, razao_social_emitente) AS issuer_name,
    count(*) AS invoice_count,
    sum(valor_nota_fiscal)::DECIMAL(28, 2) AS revenue
FROM sales
GROUP BY uf, issuer
QUALIFY place <= 3
