SELECT time_bucket(INTERVAL 10 minutes, kafka_ts) AS window_start, count(*) AS n_messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes
FROM article_events GROUP BY 1
