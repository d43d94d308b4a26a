WITH c AS (
  SELECT file_id, path, modified_at, body,
         CASE WHEN json_type(body) = 'OBJECT' THEN
           json_type(body, '$.usd_to_rub') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(body, '$.eur_to_rub') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(body, '$.usd_to_eur') IN ('BIGINT', 'UBIGINT', 'DOUBLE') END AS ok
  FROM (SELECT file_id, path, modified_at, CASE WHEN json_valid(body) THEN body END AS body
        FROM json_files WHERE suffix(path, '/rates_cache.json'))),
read AS (
  SELECT file_id, path, modified_at, coalesce(ok, false) AS accepted,
         CASE WHEN ok THEN CAST(json_extract(body, '$.usd_to_rub') AS DOUBLE) END AS usd_to_rub,
         CASE WHEN ok THEN CAST(json_extract(body, '$.eur_to_rub') AS DOUBLE) END AS eur_to_rub,
         CASE WHEN ok THEN CAST(json_extract(body, '$.usd_to_eur') AS DOUBLE) END AS usd_to_eur
  FROM c)
SELECT path, file_id, modified_at, accepted, usd_to_rub, eur_to_rub, usd_to_eur
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
      FROM read) WHERE rn = 1
