WITH m AS (
  SELECT DISTINCT ON (topic, topic_partition, msg_offset) * FROM web_hits
)
SELECT topic, count(*)::BIGINT AS messages, make_timestamp(epoch_us(min(published_at))) AS first_published,
       make_timestamp(epoch_us(max(published_at))) AS last_published,
       CASE WHEN max(published_at) > min(published_at)
            THEN count(*) / ((epoch_us(max(published_at)) - epoch_us(min(published_at))) / 1e6) END::DOUBLE AS per_second
FROM m GROUP BY topic
