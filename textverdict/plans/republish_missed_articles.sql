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
),
latest AS (
  SELECT id, titolo, autore, testo FROM ev WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) = 1
)
SELECT a.id, CASE WHEN l.id IS NULL THEN 'missed' ELSE 'changed' END AS reason,
       json_object('id', a.id, 'titolo', a.titolo, 'autore', a.autore, 'testo', a.testo,
                   '@timestamp', '2024-04-01T00:00:00.000Z')::VARCHAR AS value
FROM articles a LEFT JOIN latest l ON l.id = a.id
WHERE a.id <= coalesce((SELECT mark FROM extract_marks WHERE source = 'articoli' ORDER BY updated_at DESC, mark DESC NULLS LAST LIMIT 1), 0)
  AND (l.id IS NULL OR a.titolo IS DISTINCT FROM l.titolo OR a.autore IS DISTINCT FROM l.autore
       OR a.testo IS DISTINCT FROM l.testo)
