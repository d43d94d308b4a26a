SELECT removal_id, staff_id,
       CASE WHEN staff_id IN (SELECT id FROM staff)
             AND row_number() OVER (PARTITION BY staff_id ORDER BY requested_at, removal_id) = 1
            THEN 1 ELSE 0 END::BIGINT AS rows_affected
FROM staff_removals
