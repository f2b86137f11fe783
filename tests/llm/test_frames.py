from pyspark.sql import functions as F

from tickloom.llm.frames import bounded_sample, with_position
from tickloom.session import overriding
from tickloom.sources.workspace import checkpointed


def test_bounded_sample_has_expected_size_and_is_independent_of_partitioning(spark):
    samples = [
        sorted(bounded_sample(spark.range(50_000, numPartitions=count), 100).collect())
        for count in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert bounded_sample(spark.range(60), 100).count() == 60


def test_positions_are_consecutive_across_range_partitions(spark):
    with overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        numbered = with_position(spark.range(5_000), [F.desc("id")], checkpointed)
    assert sorted(numbered.collect()) == [(i, 4_999 - i) for i in range(5_000)]
