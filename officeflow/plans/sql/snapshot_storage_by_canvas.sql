WITH s AS (SELECT DISTINCT ON (save_id) * FROM canvas_saves),
kept_manual AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY canvas_id, strftime(ts, '%Y%m%d_%H%M%S')
                                 ORDER BY ts DESC, save_id DESC) AS rn
    FROM s WHERE kind = 'manual' AND octet_length(content) > 0) WHERE rn = 1),
kept_auto AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY canvas_id ORDER BY ts DESC, save_id DESC) AS rn
    FROM s WHERE kind = 'auto' AND octet_length(content) > 0) WHERE rn = 1),
kept AS (SELECT save_id, canvas_id, octet_length(content) AS size FROM kept_manual
         UNION ALL SELECT save_id, canvas_id, octet_length(content) FROM kept_auto),
o AS (
  SELECT canvas_id,
         CASE WHEN coalesce(octet_length(content), 0) = 0 AND kind = 'manual' THEN 'rejected'
              WHEN coalesce(octet_length(content), 0) = 0 THEN 'skipped'
              WHEN save_id IN (SELECT save_id FROM kept) THEN 'stored' ELSE 'superseded' END AS outcome
  FROM s WHERE kind IN ('auto', 'manual'))
SELECT canvas_id, count(*) AS saves,
       coalesce((SELECT count(*) FROM kept k WHERE k.canvas_id = o.canvas_id), 0) AS stored_files,
       coalesce((SELECT sum(size) FROM kept k WHERE k.canvas_id = o.canvas_id), 0)::BIGINT AS stored_bytes,
       count(*) FILTER (WHERE outcome = 'superseded') AS superseded,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected,
       count(*) FILTER (WHERE outcome = 'skipped') AS skipped
FROM o GROUP BY canvas_id
