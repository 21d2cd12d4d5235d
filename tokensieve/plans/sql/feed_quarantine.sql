-- The unreadable responses.
-- uses: judged_responses
SELECT * FROM judged_responses WHERE reason IS NOT NULL
