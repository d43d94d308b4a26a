WITH feed AS (SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at,
                    CASE WHEN json_valid(payload) THEN payload END AS payload FROM rate_feed),
parsed AS (
  SELECT fetch_id, fetched_at,
         CASE WHEN json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.rates') = 'OBJECT'
                   AND json_type(payload, '$.rates.USD') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND json_type(payload, '$.rates.EUR') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(payload, '$.rates.USD') AS DOUBLE) END AS usd_q,
         CASE WHEN json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.rates') = 'OBJECT'
                   AND json_type(payload, '$.rates.USD') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND json_type(payload, '$.rates.EUR') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(payload, '$.rates.EUR') AS DOUBLE) END AS eur_q
  FROM feed),
ing AS (
  SELECT fetch_id, fetched_at,
         coalesce(isfinite(usd_q) AND isfinite(eur_q) AND usd_q <> 0 AND eur_q <> 0, false) AS valid,
         usd_q, eur_q
  FROM parsed),
live AS (
  SELECT fetch_id, fetched_at, valid,
         CASE WHEN valid THEN 1.0::DOUBLE / usd_q END AS usd_to_rub,
         CASE WHEN valid THEN 1.0::DOUBLE / eur_q END AS eur_to_rub,
         CASE WHEN valid THEN (1.0::DOUBLE / usd_q) / (1.0::DOUBLE / eur_q) END AS usd_to_eur
  FROM ing),
carried AS (
  SELECT *, last_value(CASE WHEN valid THEN fetch_id END IGNORE NULLS)
              OVER (ORDER BY fetched_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS from_fetch_id
  FROM live),
resolved AS (
  SELECT c.fetch_id, c.fetched_at,
         CASE WHEN c.valid THEN 'live' WHEN c.from_fetch_id IS NOT NULL THEN 'cache' ELSE 'default' END
           AS source,
         coalesce(g.usd_to_rub, 81.5::DOUBLE) AS usd_to_rub,
         coalesce(g.eur_to_rub, 94.0::DOUBLE) AS eur_to_rub,
         coalesce(g.usd_to_eur, 0.86::DOUBLE) AS usd_to_eur,
         c.from_fetch_id
  FROM carried c LEFT JOIN live g ON g.fetch_id = c.from_fetch_id),
points AS (SELECT DISTINCT ON (fetched_at) * FROM resolved ORDER BY fetched_at, fetch_id DESC)
SELECT fetched_at AS valid_from, lead(fetched_at) OVER (ORDER BY fetched_at) AS valid_to, fetch_id, source,
       usd_to_rub, eur_to_rub, usd_to_eur
FROM points
UNION ALL
SELECT NULL, (SELECT min(fetched_at) FROM points), NULL, 'default', 81.5, 94.0, 0.86
