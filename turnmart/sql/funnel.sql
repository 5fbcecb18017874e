-- The capability funnel over the evaluations in the relation "judged".
WITH
    verdicts AS (
        SELECT graph_version, [
            overall_success,
            list_bool_and([persona_adherence, follows_rules, format_valid]),
            list_bool_and([faithfulness, answer_relevance, context_relevance]),
            list_bool_and([handles_irrelevance, includes_key_info])
        ] AS verdict,
        if(overall_success, coalesce(list_position(verdict, false), 5), 1) AS dropped_at,
        unnest([1, 2, 3, 4]) AS stage,
        unnest([
            'Base Functionality', 'Behavioral Compliance',
            'Content Quality', 'Advanced Capabilities'
        ]) AS stage_name
        FROM judged
    )
SELECT graph_version, stage, stage_name,
    count(*) FILTER (dropped_at >= stage) AS entered,
    count(verdict[stage]) FILTER (dropped_at >= stage) AS assessed,
    count(*) FILTER (dropped_at > stage) AS survived,
    100 * survived / nullif(entered, 0) AS survival_pct
FROM verdicts
GROUP BY graph_version, stage, stage_name
