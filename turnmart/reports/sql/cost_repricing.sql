WITH repriced AS (
    SELECT daily_load.graph_version, token_prices.graph_version AS price_version, count(*) AS turns,
        sum(
            graph_total_prompt_tokens * graph_prompt_price
            + graph_total_completion_tokens * graph_completion_price
            + eval_total_prompt_tokens * eval_prompt_price
            + eval_total_completion_tokens * eval_completion_price
        ) / 1e6 AS repriced_cost
    FROM daily_load, token_prices
    WHERE COLUMNS('_tokens$') NOTNULL
    GROUP BY ALL
)
SELECT r.*, r.repriced_cost / r.turns AS cost_per_turn,
    r.repriced_cost / nullif(own.repriced_cost, 0) AS cost_ratio
FROM repriced AS r
LEFT JOIN repriced AS own
    ON own.graph_version = r.graph_version AND own.price_version = r.graph_version
