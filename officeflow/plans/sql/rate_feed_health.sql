WITH feed AS (SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at, payload,
                     CASE WHEN json_valid(payload) THEN payload END AS j FROM rate_feed),
q AS (
  SELECT fetched_at, payload, j IS NOT NULL AS parsed,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.rates') = 'OBJECT'
                   AND json_type(j, '$.rates.USD') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(j, '$.rates.EUR') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.rates.USD') AS DOUBLE) END AS u,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.rates') = 'OBJECT'
                   AND json_type(j, '$.rates.USD') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(j, '$.rates.EUR') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.rates.EUR') AS DOUBLE) END AS e
  FROM feed),
v AS (SELECT *, coalesce(isfinite(u) AND isfinite(e) AND u <> 0 AND e <> 0, false) AS valid,
             payload IS NULL OR length(payload) = 0 AS empty FROM q)
SELECT CAST(fetched_at AS DATE) AS day, count(*) AS fetches, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE empty) AS no_response,
       count(*) FILTER (WHERE NOT empty AND NOT parsed) AS not_json,
       count(*) FILTER (WHERE parsed AND NOT valid) AS bad_quotes
FROM v GROUP BY CAST(fetched_at AS DATE)
