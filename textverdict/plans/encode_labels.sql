SELECT id, label, CASE WHEN label = 'FAKE' THEN 1.0 ELSE 0.0 END::DOUBLE AS label_index FROM corpus
