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
  SELECT kafka_offset, kafka_ts, value, parsed, v,
         CASE WHEN parsed AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.id')::BIGINT END AS id,
         CASE WHEN parsed THEN json_extract_string(v, '$.titolo') END AS titolo,
         CASE WHEN parsed THEN json_extract_string(v, '$.autore') END AS autore,
         CASE WHEN parsed THEN json_extract_string(v, '$.testo') END AS testo,
         CASE WHEN parsed THEN json_extract_string(v, '$."@timestamp"') END AS data
  FROM p
)
SELECT CASE WHEN parsed THEN array_to_string(list_sort(list_distinct(json_keys(v))), ',')
            ELSE '(unparsable)' END AS fields,
       count(*) AS n_messages, min(kafka_offset) AS first_offset
FROM ev GROUP BY 1
