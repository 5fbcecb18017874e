FROM ${latency_mart}
