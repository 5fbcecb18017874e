-- Rows per table and day after a full build from staging.
WITH
    turn_rows AS ${turns},
    document_rows AS ${documents},
    evaluation_rows AS ${evaluations},
    cost_rows AS ${cost_mart},
    quality_rows AS (WITH judged AS ${evaluations} FROM ${quality_mart})
FROM ${table_inventory}
