-- uses: register_by_hash
SELECT DISTINCT request_id, answer.id IS NOT NULL AS found, answer.*
FROM api_requests request
LEFT JOIN register_by_hash known USING (imagem_hash)
LEFT JOIN invoice_register answer ON answer.id = coalesce(request.id, known.id)
WHERE operacao = 'get'
