WITH docs AS (
  SELECT file_name, body,
         CASE WHEN json_valid(body) THEN body END AS whole,
         CASE WHEN json_valid(string_split(body, chr(10))[1]) THEN string_split(body, chr(10))[1] END AS first_line
  FROM corpus_files
), records AS (
  SELECT file_name, unnest(CAST(whole AS JSON[])) AS r FROM docs WHERE json_type(whole) = 'ARRAY'
  UNION ALL
  SELECT file_name, whole AS r FROM docs WHERE json_type(whole) = 'OBJECT'
  UNION ALL
  SELECT file_name, first_line AS r FROM docs WHERE whole IS NULL AND json_type(first_line) = 'OBJECT'
)
SELECT file_name,
       json_extract_string(r, '$.title') AS title,
       json_extract_string(r, '$.text') AS text,
       json_extract_string(r, '$.label') AS label
FROM records WHERE json_type(r) = 'OBJECT'
