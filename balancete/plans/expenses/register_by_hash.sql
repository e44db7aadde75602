-- The stored row with the lowest id for each document hash.
SELECT DISTINCT ON (imagem_hash) *
FROM invoice_register
WHERE imagem_hash IS NOT NULL
ORDER BY imagem_hash, id
