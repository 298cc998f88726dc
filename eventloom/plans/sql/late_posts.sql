SELECT DISTINCT post_id, make_timestamp(epoch_us(created_at)) AS created_at, make_timestamp(epoch_us(received_at)) AS received_at,
       (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS delay_seconds
FROM posts WHERE (epoch_us(received_at) - epoch_us(created_at)) / 1e6 > 30
