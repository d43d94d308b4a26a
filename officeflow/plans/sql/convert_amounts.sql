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
cur AS (SELECT * FROM resolved ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1),
rate AS (
  SELECT coalesce((SELECT usd_to_rub FROM cur), 81.5::DOUBLE) AS usd_to_rub,
         coalesce((SELECT eur_to_rub FROM cur), 94.0::DOUBLE) AS eur_to_rub),
e AS (SELECT DISTINCT ON (request_id) * FROM amount_edits),
p AS (
  SELECT request_id, session_id, ts, currency AS currency_raw, amount_text,
         upper(regexp_replace(currency, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS currency, CASE WHEN regexp_full_match(regexp_replace(amount_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(amount_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(amount_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS amount
  FROM e),
v AS (SELECT *, coalesce(amount IS NOT NULL AND currency IN ('USD', 'EUR', 'RUB'), false) AS valid,
             CASE currency WHEN 'USD' THEN amount * (SELECT usd_to_rub FROM rate) WHEN 'EUR' THEN amount * (SELECT eur_to_rub FROM rate)
                           WHEN 'RUB' THEN amount END AS rub
      FROM p)
SELECT request_id, session_id, ts, currency, amount, valid,
       CASE WHEN valid THEN CASE currency WHEN 'USD' THEN amount ELSE rub / (SELECT usd_to_rub FROM rate) END END AS usd,
       CASE WHEN valid THEN CASE currency WHEN 'EUR' THEN amount ELSE rub / (SELECT eur_to_rub FROM rate) END END AS eur,
       CASE WHEN valid THEN rub END AS rub
FROM v
