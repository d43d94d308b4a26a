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
    FROM s WHERE kind = 'auto' AND octet_length(content) > 0) WHERE rn = 1)
SELECT canvas_id, file_name, save_id, ts, content, octet_length(content)::BIGINT AS file_size
FROM kept_auto
