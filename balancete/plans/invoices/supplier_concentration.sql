-- uses: header_parties
SELECT
    recipient,
    sum(paid)::DECIMAL(28, 2) AS spend,
    count(*) AS supplier_count,
    first(issuer ORDER BY paid DESC, issuer) AS top_issuer,
    max(part) AS top_share,
    sum(part * part) AS concentration
FROM (
    SELECT
        recipient,
        issuer,
        sum(valor_nota_fiscal) AS paid,
        paid::DOUBLE / (sum(paid) OVER (PARTITION BY recipient))::DOUBLE AS part
    FROM header_parties
    WHERE issuer IS NOT NULL AND recipient IS NOT NULL AND valor_nota_fiscal > 0
    GROUP BY recipient, issuer
)
GROUP BY recipient
