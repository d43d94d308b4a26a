WITH s AS (SELECT DISTINCT ON (save_id) * FROM canvas_saves),
kept_manual AS (
  SELECT * FROM (
    SELECT *, 'drawing_' || strftime(ts, '%Y%m%d_%H%M%S') || '.png' AS file_name,
           row_number() OVER (PARTITION BY canvas_id, strftime(ts, '%Y%m%d_%H%M%S')
                              ORDER BY ts DESC, save_id DESC) AS rn
    FROM s WHERE kind = 'manual' AND octet_length(content) > 0) WHERE rn = 1),
kept_auto AS (
  SELECT * FROM (
    SELECT *, 'autosave_backup.png' AS file_name,
           row_number() OVER (PARTITION BY canvas_id ORDER BY ts DESC, save_id DESC) AS rn
    FROM s WHERE kind = 'auto' AND octet_length(content) > 0) WHERE rn = 1),
kept AS (SELECT save_id FROM kept_manual UNION ALL SELECT save_id FROM kept_auto)
SELECT save_id, canvas_id, kind,
       CASE kind WHEN 'auto' THEN 'autosave_backup.png'
                 ELSE 'drawing_' || strftime(ts, '%Y%m%d_%H%M%S') || '.png' END AS file_name,
       CASE WHEN coalesce(octet_length(content), 0) = 0 AND kind = 'manual' THEN 'rejected'
            WHEN coalesce(octet_length(content), 0) = 0 THEN 'skipped'
            WHEN save_id IN (SELECT save_id FROM kept) THEN 'stored'
            ELSE 'superseded' END AS outcome
FROM s WHERE kind IN ('auto', 'manual')
