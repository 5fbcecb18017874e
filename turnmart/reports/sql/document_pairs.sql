SELECT *, turns_together / (turns_a + turns_b - turns_together) AS overlap
FROM ${co_retrieved}
