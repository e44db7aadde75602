-- The first successful call of each service for each upload.
SELECT DISTINCT ON (upload_id, service) upload_id, service, reply_id, body
FROM model_replies
WHERE http_status = 200
ORDER BY upload_id, service, reply_id
