-- The till feed with its instants as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at, make_timestamp(epoch_us(sold_at)) AS sold_at)
FROM till_feed
