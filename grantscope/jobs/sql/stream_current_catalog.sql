-- uses: polls
SELECT organization_id, kind, target, seq, fetched_at, verdict = 'good' AS present, entries
FROM polls WHERE poll = last_poll
