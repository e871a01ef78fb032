SELECT min(kafka_offset) AS kafka_offset, arg_min(kafka_ts, kafka_offset) AS kafka_ts, value,
       count(*) AS n_copies
FROM article_events GROUP BY value
