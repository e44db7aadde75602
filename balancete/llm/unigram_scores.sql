-- The smoothed unigram baseline that the language model is held against.
WITH tokens AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS tokens, sum(seen) + 0.5 * (count(*) + 1) AS smoothed FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT tokens FROM totals) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (SELECT smoothed FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
