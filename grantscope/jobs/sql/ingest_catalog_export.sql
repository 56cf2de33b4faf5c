-- uses: responses, polls
SELECT organization_id, kind, outcome, count(*) AS responses,
       sum(CASE WHEN outcome = 'loaded' THEN entries ELSE 0 END)::BIGINT AS entries
FROM (
    SELECT organization_id, kind, verdict AS outcome, 0 AS entries FROM responses
    WHERE verdict IN ('failed', 'malformed')
    UNION ALL
    SELECT organization_id, kind,
           CASE WHEN poll < last_poll THEN 'superseded' WHEN verdict = 'gone' THEN 'gone' ELSE 'loaded' END, entries
    FROM polls
)
GROUP BY ALL
