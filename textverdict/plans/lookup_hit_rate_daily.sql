SELECT (l.requested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_requests,
       count(a.id) AS n_found, count(*) - count(a.id) AS n_not_found
FROM lookups l LEFT JOIN articles a ON l.article_id = a.id
GROUP BY 1
