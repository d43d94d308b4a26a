WITH side AS (
  SELECT file_id, path, modified_at, body,
         CASE WHEN json_type(body) = 'OBJECT' THEN
           json_type(body, '$.image_path') = 'VARCHAR'
           AND json_type(body, '$.width') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.height') IN ('BIGINT', 'UBIGINT')
           AND json_type(body, '$.file_size') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract(body, '$.width') AS INTEGER) IS NOT NULL
           AND TRY_CAST(json_extract(body, '$.height') AS INTEGER) IS NOT NULL
           AND TRY_CAST(json_extract(body, '$.file_size') AS BIGINT) IS NOT NULL
           AND json_type(body, '$.created_at') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(body, '$.created_at'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           AND TRY_CAST(replace(json_extract_string(body, '$.created_at'), 'T', ' ') AS TIMESTAMP) IS NOT NULL
         END AS ok
  FROM (SELECT file_id, path, modified_at, CASE WHEN json_valid(body) THEN body END AS body
        FROM json_files WHERE suffix(path, '_meta.json'))),
loaded AS (
  SELECT file_id, path, modified_at, coalesce(ok, false) AS accepted,
         CASE WHEN ok THEN json_extract_string(body, '$.image_path') END AS image_path,
         CASE WHEN ok THEN CAST(json_extract(body, '$.width') AS INTEGER) END AS width,
         CASE WHEN ok THEN CAST(json_extract(body, '$.height') AS INTEGER) END AS height,
         CASE WHEN ok THEN CAST(replace(json_extract_string(body, '$.created_at'), 'T', ' ') AS TIMESTAMP) END
           AS created_at,
         CASE WHEN ok THEN CAST(json_extract(body, '$.file_size') AS BIGINT) END AS file_size
  FROM side)
SELECT path, file_id, modified_at, accepted, image_path, width, height, created_at, file_size
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
      FROM loaded) WHERE rn = 1
