SELECT source, mark, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY updated_at DESC, mark DESC NULLS LAST) AS rn
  FROM extract_marks
) WHERE rn = 1
