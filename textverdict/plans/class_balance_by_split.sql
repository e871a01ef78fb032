WITH rows AS (
  SELECT id, title, text, label,
         CASE WHEN label = 'FAKE' THEN 1.0 ELSE 0.0 END::DOUBLE AS label_index,
         (('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER AS bucket
  FROM corpus WHERE title IS NOT NULL AND text IS NOT NULL
)
SELECT CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split, label_index, count(*) AS n_rows
FROM rows GROUP BY 1, 2
