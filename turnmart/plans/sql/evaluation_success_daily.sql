WITH judged AS ${evaluations}
FROM ${quality_mart}
