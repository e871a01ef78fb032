WITH docs AS (
  SELECT file_name,
         CASE WHEN json_valid(body) THEN body END AS whole,
         CASE WHEN json_valid(string_split(body, chr(10))[1]) THEN string_split(body, chr(10))[1] END AS first_line
  FROM corpus_files
), judged AS (
  SELECT file_name,
         CASE WHEN json_type(whole) = 'ARRAY' THEN json_array_length(whole)
              WHEN json_type(whole) = 'OBJECT' THEN 1
              WHEN whole IS NULL AND json_type(first_line) = 'OBJECT' THEN 1
              ELSE 0 END AS n_records,
         coalesce(json_type(whole) IN ('ARRAY', 'OBJECT'), false)
           OR (whole IS NULL AND coalesce(json_type(first_line) = 'OBJECT', false)) AS readable
  FROM docs
)
SELECT file_name, n_records::BIGINT AS n_records, NOT readable AS dropped FROM judged
