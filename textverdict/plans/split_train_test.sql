SELECT id, b AS bucket, CASE WHEN b < 70 THEN 'train' ELSE 'test' END AS split FROM (
  SELECT id, (('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER AS b FROM corpus
)
