-- uses: expense_claims
SELECT *, min(id) OVER expense AS first_id, count(*) OVER expense AS claim_count
FROM expense_claims
WHERE tax_id IS NOT NULL AND data_emissao IS NOT NULL AND valor_total IS NOT NULL
WINDOW expense AS (PARTITION BY tax_id, data_emissao, valor_total)
QUALIFY claim_count > 1
