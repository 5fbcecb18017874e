WITH
    visits AS (
        SELECT thread_id, date_trunc('week', day)::DATE AS week,
            min(week) OVER (PARTITION BY thread_id) AS first_week
        FROM ${turns}
        WHERE thread_id NOTNULL AND day NOTNULL
    ),
    cohorts AS (SELECT first_week, count(DISTINCT thread_id) AS began FROM visits GROUP BY ALL)
SELECT first_week, ((week - first_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT thread_id) AS active_threads, 100 * active_threads / began AS retained_pct
FROM visits JOIN cohorts USING (first_week)
GROUP BY first_week, weeks_later, began
