WITH events AS (
    SELECT id, tipo_despesa, cnpj, data_emissao, valor_total, status FROM invoice_register
    UNION BY NAME
    SELECT id, tipo_despesa, cnpj, data_emissao, valor_total, status, request_id, operacao
    FROM api_requests SEMI JOIN invoice_register USING (id)
    WHERE operacao IN ('update', 'delete')
)
SELECT
    id,
    (row_number() OVER in_order)::INTEGER AS version_no,
    request_id AS from_request,
    lead(request_id) OVER in_order AS to_request,
    lead(operacao) OVER in_order AS ended_by,
    tipo_despesa, cnpj, data_emissao, valor_total, status
FROM events
WINDOW in_order AS (PARTITION BY id ORDER BY request_id NULLS FIRST)
QUALIFY count(*) FILTER (operacao = 'delete') OVER in_order = 0
