SELECT
    id,
    (row_number() OVER (ORDER BY id) + 9) // 10 AS page,
    ((row_number() OVER (ORDER BY id) - 1) % 10 + 1)::INTEGER AS line_no,
    (count(*) OVER () + 9) // 10 AS page_count,
    cnpj,
    status
FROM invoice_register
