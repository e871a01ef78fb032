WITH e AS (
  SELECT kafka_offset, kafka_ts, value, decode(value) AS v FROM article_events
),
vj AS (
  SELECT kafka_offset, kafka_ts, value, CASE WHEN json_valid(v) THEN v END AS vj FROM e
),
p AS (
  SELECT kafka_offset, kafka_ts, value, coalesce(json_type(vj) = 'OBJECT', false) AS parsed,
         CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS v
  FROM vj
),
ev AS (
  SELECT kafka_offset, kafka_ts, value, parsed,
         CASE WHEN parsed AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.id')::BIGINT END AS id,
         CASE WHEN parsed THEN json_extract_string(v, '$.titolo') END AS titolo,
         CASE WHEN parsed THEN json_extract_string(v, '$.autore') END AS autore,
         CASE WHEN parsed THEN json_extract_string(v, '$.testo') END AS testo,
         CASE WHEN parsed THEN json_extract_string(v, '$."@timestamp"') END AS data
  FROM p
), cursor AS (
  SELECT coalesce((
    SELECT mark FROM (
      SELECT mark, row_number() OVER (ORDER BY updated_at DESC, mark DESC NULLS LAST) AS rn
      FROM extract_marks WHERE source = 'articoli'
    ) WHERE rn = 1), 0) AS mark
),
latest AS (
  SELECT * FROM (
    SELECT id, titolo, autore, testo, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn,
           count(*) OVER (PARTITION BY id) AS n_messages
    FROM ev WHERE id IS NOT NULL
  ) WHERE rn = 1
)
SELECT coalesce(a.id, l.id) AS id,
       CASE WHEN l.id IS NULL THEN 'unpublished'
            WHEN a.id IS NULL THEN 'deleted'
            WHEN a.titolo IS DISTINCT FROM l.titolo OR a.autore IS DISTINCT FROM l.autore
                 OR a.testo IS DISTINCT FROM l.testo THEN 'changed'
            ELSE 'same' END AS status,
       coalesce(l.n_messages, 0) AS n_messages,
       coalesce(a.id, l.id) <= (SELECT mark FROM cursor) AS below_mark
FROM articles a FULL OUTER JOIN latest l ON a.id = l.id
