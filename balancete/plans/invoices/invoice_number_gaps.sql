-- uses: header_parties
SELECT
    issuer,
    serie,
    numero + 1 AS first_missing,
    lead(numero) OVER (PARTITION BY issuer, serie ORDER BY numero) - 1 AS last_missing,
    last_missing - numero AS missing_count
FROM (
    SELECT issuer, TRY_CAST(serie AS INTEGER) AS serie, TRY_CAST(numero AS BIGINT) AS numero
    FROM header_parties header
    WHERE issuer IS NOT NULL
        AND regexp_full_match(header.serie, ' *\d{1,9} *')
        AND regexp_full_match(header.numero, ' *\d{1,9} *')
)
QUALIFY missing_count > 0
