-- The distinct messages that were received at most six hours after their observation.
SELECT DISTINCT ON (message_id) *
FROM bedside_feed
WHERE epoch_us(received_at) - epoch_us(observed_at) BETWEEN 0 AND 6 * 3600 * 1e6
