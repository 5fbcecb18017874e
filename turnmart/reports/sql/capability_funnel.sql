WITH judged AS ${evaluations}
FROM ${funnel}
