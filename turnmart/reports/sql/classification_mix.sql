SELECT graph_version, node_name, classification, count(*) AS evaluations,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY graph_version, node_name) AS share_pct
FROM ${evaluations}
GROUP BY graph_version, node_name, classification
