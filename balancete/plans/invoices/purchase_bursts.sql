-- uses: header_parties
WITH invoices AS (
    SELECT issuer, recipient, chave_acesso, data_emissao, max(valor_nota_fiscal) AS amount
    FROM header_parties
    WHERE issuer || recipient || chave_acesso IS NOT NULL AND data_emissao IS NOT NULL
    GROUP BY ALL
),
paused AS (
    SELECT *, data_emissao > lag(data_emissao) OVER pair + INTERVAL 24 HOUR AS starts_burst
    FROM invoices
    WINDOW pair AS (PARTITION BY issuer, recipient ORDER BY data_emissao)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER pair AS burst
    FROM paused
    WINDOW pair AS (PARTITION BY issuer, recipient ORDER BY data_emissao)
)
SELECT
    issuer,
    recipient,
    min(data_emissao) AS started_at,
    max(data_emissao) AS ended_at,
    count(*) AS invoice_count,
    sum(amount)::DECIMAL(28, 2) AS total
FROM numbered
GROUP BY issuer, recipient, burst
HAVING count(*) >= 3
