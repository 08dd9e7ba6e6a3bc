WITH RECURSIVE cookies AS (
    SELECT DISTINCT uid, sid FROM event_log WHERE sid <> 'unknown'
), reachable(uid, other) AS (
    SELECT DISTINCT uid, uid FROM event_log
    UNION
    SELECT r.uid, b.uid FROM reachable r JOIN cookies a ON a.uid = r.other JOIN cookies b ON b.sid = a.sid
)
SELECT uid, min(other) AS identity_uid, count(*) AS identity_size, min(first_time) AS identity_first_time
FROM reachable JOIN (SELECT uid AS other, min(access_time) AS first_time FROM event_log GROUP BY uid) USING (other)
GROUP BY uid
