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
near AS (
  SELECT fetch_id, usd_to_rub, eur_to_rub, list_sort(list(usd_to_rub) OVER w) AS usd, list_sort(list(eur_to_rub) OVER w) AS eur
  FROM live WHERE valid
  WINDOW w AS (ORDER BY fetched_at, fetch_id ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING)),
middle AS (
  SELECT fetch_id, usd_to_rub, eur_to_rub, (usd[(len(usd) + 1) // 2] + usd[len(usd) // 2 + 1]) / 2 AS usd,
         (eur[(len(eur) + 1) // 2] + eur[len(eur) // 2 + 1]) / 2 AS eur
  FROM near),
suspects AS (
  SELECT fetch_id FROM middle
  WHERE usd_to_rub < usd / 2 OR usd_to_rub > usd * 2 OR eur_to_rub < eur / 2 OR eur_to_rub > eur * 2),
trusted AS (SELECT * REPLACE (valid AND fetch_id NOT IN (SELECT fetch_id FROM suspects) AS valid) FROM live),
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
carried_trusted AS (
  SELECT *, last_value(CASE WHEN valid THEN fetch_id END IGNORE NULLS)
              OVER (ORDER BY fetched_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS from_fetch_id
  FROM trusted),
resolved_trusted AS (
  SELECT c.fetch_id, c.fetched_at,
         CASE WHEN c.valid THEN 'live' WHEN c.from_fetch_id IS NOT NULL THEN 'cache' ELSE 'default' END
           AS source,
         coalesce(g.usd_to_rub, 81.5::DOUBLE) AS usd_to_rub,
         coalesce(g.eur_to_rub, 94.0::DOUBLE) AS eur_to_rub,
         coalesce(g.usd_to_eur, 0.86::DOUBLE) AS usd_to_eur,
         c.from_fetch_id
  FROM carried_trusted c LEFT JOIN trusted g ON g.fetch_id = c.from_fetch_id),
e AS (SELECT DISTINCT ON (request_id) * FROM amount_edits),
p AS (
  SELECT request_id, session_id, ts, currency AS currency_raw, amount_text,
         upper(regexp_replace(currency, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS currency, CASE WHEN regexp_full_match(regexp_replace(amount_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(amount_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(amount_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS amount
  FROM e),
points AS (
  SELECT DISTINCT ON (o.fetched_at) o.fetched_at, o.from_fetch_id, o.usd_to_rub AS ou, o.eur_to_rub AS oe,
         n.source AS new_source, n.usd_to_rub AS nu, n.eur_to_rub AS ne
  FROM resolved o JOIN resolved_trusted n USING (fetch_id) ORDER BY o.fetched_at, o.fetch_id DESC),
j AS (
  SELECT p.*, points.*, CASE currency WHEN 'USD' THEN amount * ou WHEN 'EUR' THEN amount * oe ELSE amount END AS old_rub,
         CASE currency WHEN 'USD' THEN amount * nu WHEN 'EUR' THEN amount * ne ELSE amount END AS new_rub
  FROM p ASOF JOIN points ON p.ts >= points.fetched_at
  WHERE amount IS NOT NULL AND currency IN ('USD', 'EUR', 'RUB'))
SELECT request_id, session_id, ts, currency, amount, from_fetch_id AS suspect_fetch_id,
       CASE currency WHEN 'USD' THEN amount ELSE old_rub / ou END AS old_usd,
       CASE currency WHEN 'EUR' THEN amount ELSE old_rub / oe END AS old_eur, old_rub, new_source,
       CASE currency WHEN 'USD' THEN amount ELSE new_rub / nu END AS new_usd,
       CASE currency WHEN 'EUR' THEN amount ELSE new_rub / ne END AS new_eur, new_rub
FROM j WHERE from_fetch_id IN (SELECT fetch_id FROM suspects)
