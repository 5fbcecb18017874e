FROM ${turn_fact}
