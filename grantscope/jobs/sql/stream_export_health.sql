-- uses: responses
SELECT organization_id, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) FILTER (verdict = 'good') AS good, count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'gone') AS gone, count(*) FILTER (verdict = 'failed') AS failed
FROM responses GROUP BY ALL
