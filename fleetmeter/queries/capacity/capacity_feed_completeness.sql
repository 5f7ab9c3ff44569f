WITH errors AS (
    SELECT region, event_id, timezone('UTC', received_at) AS arrival, unnest([0, 60, 600, 3600]) AS lateness_seconds,
           time_bucket(INTERVAL 30 MINUTE, timezone('UTC', event_time)) + INTERVAL 30 MINUTE AS bin_end
    FROM api_logs
    WHERE contains(message, 'InsufficientInstanceCapacity')
), counted AS (
    SELECT region, lateness_seconds, count(DISTINCT event_id) AS happened,
           count(DISTINCT event_id) FILTER (arrival < bin_end + to_seconds(lateness_seconds)) AS published
    FROM errors
    WHERE bin_end + to_seconds(lateness_seconds)
          <= (SELECT timezone('UTC', max(least(event_time, received_at))) FROM api_logs)
    GROUP BY region, lateness_seconds, bin_end
)
SELECT region, lateness_seconds, count(*) AS bins, count(*) FILTER (published < happened) AS short_bins,
       count(*) FILTER (published = 0) AS unpublished_bins, sum(happened)::BIGINT AS errors,
       sum(happened - published)::BIGINT AS late_errors
FROM counted
GROUP BY ALL
