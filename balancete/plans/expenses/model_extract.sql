-- uses: document_scan, first_replies, parse_model_json
SELECT
    upload_id,
    kind,
    reply_id,
    CASE WHEN parsed THEN 'ok' WHEN NOT parsed THEN 'bad_reply' ELSE 'no_reply' END AS outcome,
    tipo_despesa, cnpj, data_emissao, valor_total
FROM document_scan
LEFT JOIN (FROM first_replies WHERE service = 'vision') USING (upload_id)
LEFT JOIN parse_model_json USING (upload_id, reply_id)
WHERE kind <> 'unsupported' AND imagem_hash IS NOT NULL
