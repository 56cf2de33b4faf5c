-- uses: polls
SELECT * FROM polls WHERE poll = last_poll AND verdict = 'good'
