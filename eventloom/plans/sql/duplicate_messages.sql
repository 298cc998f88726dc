WITH m AS (
  SELECT DISTINCT ON (topic, topic_partition, msg_offset) * FROM web_hits
)
SELECT key, value, count(*)::BIGINT AS copies, make_timestamp(epoch_us(min(published_at))) AS first_published
FROM m GROUP BY key, value HAVING count(*) >= 2
