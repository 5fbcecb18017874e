-- The evaluation fact over staging, followed by each row's day and path.
SELECT * EXCLUDE (persona_adherence, follows_rules, format_valid, context_relevance, path)
    REPLACE (turn_index + 1 AS turn_index)
FROM ${evaluations}
