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
x AS (
  SELECT id, min(epoch_us(try_strptime(data, '%Y-%m-%dT%H:%M:%S.%gZ'))) AS extracted FROM ev
  WHERE regexp_full_match(data, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') GROUP BY id
),
s AS (
  SELECT i.id, (inserted_at AT TIME ZONE 'UTC')::DATE AS day, extracted, extracted - epoch_us(inserted_at) AS wait,
         i.id > coalesce((SELECT mark FROM extract_marks WHERE source = 'articoli' ORDER BY updated_at DESC, mark DESC NULLS LAST LIMIT 1), 0) AS above
  FROM article_inserts i LEFT JOIN x ON x.id = i.id WHERE inserted_at IS NOT NULL
)
SELECT day, count(*) AS n_stored, count(extracted) AS n_published,
       count(*) FILTER (extracted IS NULL AND above) AS n_waiting,
       count(*) FILTER (extracted IS NULL AND NOT above) AS n_missed,
       sum(wait)::DOUBLE / count(extracted) / 1e6 AS avg_wait, max(wait) / 1e6 AS max_wait
FROM s GROUP BY day
