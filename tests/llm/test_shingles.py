"""Compare packed bit counters with a per-bit reference count."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from turnmart.llm.shingles import PackedBitCounter


@pytest.mark.parametrize("voters", [1, 2, 6, 2**14 - 1, 2**14, 70_000])
def test_counters_compute_bitwise_majority_without_overflow(spark, voters):
    hashes_df = spark.range(voters).select(
        xxhash64("id").bitwiseOR(-(2**56)).alias("hash")
    )
    counter = PackedBitCounter(voters)
    sums = [F.sum(packed_bits) for packed_bits in counter.ballots("hash").values()]
    (actual,) = hashes_df.agg(counter.majority(sums, count("*"))).first()
    hashes = hashes_df.toArrow()["hash"].to_numpy()
    assert actual % 2**64 == sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).mean() > 0.5
    )
