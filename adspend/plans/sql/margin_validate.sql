-- STANDALONE
WITH docs AS (
    SELECT snapshot_id, fetched_at,
           coalesce(status = 200 AND body IS NOT NULL, false) AS fetched,
           CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                THEN TRY_CAST(body AS JSON) END AS obj
    FROM margin_docs
), members AS (
    SELECT snapshot_id, unnest(json_keys(obj)) AS k, obj FROM docs WHERE obj IS NOT NULL
), bad AS (
    SELECT snapshot_id, count(*) AS n_members,
           sum(CASE WHEN json_type(obj, '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 0 ELSE 1 END) AS n_bad
    FROM members GROUP BY snapshot_id
)
SELECT d.snapshot_id, d.fetched_at,
       CASE WHEN NOT d.fetched THEN 'fetch_failed'
            WHEN d.obj IS NULL THEN 'not_object'
            WHEN coalesce(b.n_bad, 0) > 0 THEN 'bad_margin' ELSE 'ok' END AS state,
       CASE WHEN d.obj IS NOT NULL THEN coalesce(b.n_members, 0) END::BIGINT AS entries
FROM docs d LEFT JOIN bad b USING (snapshot_id)
