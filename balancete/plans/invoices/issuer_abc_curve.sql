-- uses: header_parties
SELECT
    issuer,
    row_number() OVER ranking AS place,
    revenue,
    (sum(revenue) OVER ranking)::DECIMAL(28, 2) AS cumulative_revenue,
    CASE
        WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 80 THEN 'A'
        WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT issuer, sum(valor_nota_fiscal)::DECIMAL(28, 2) AS revenue
    FROM header_parties
    WHERE issuer IS NOT NULL AND valor_nota_fiscal > 0
    GROUP BY issuer
)
WINDOW ranking AS (ORDER BY revenue DESC, issuer)
