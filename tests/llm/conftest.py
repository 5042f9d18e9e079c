from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from evenstep.llm.buckets import BUCKET_RECORDS, FAN_OUT
from evenstep.llm.verification import BLOCK_DOCUMENTS, TILE_BLOCKS
from evenstep.settings import Limits
from tests.helpers import settings

# Limit task overhead: the test tables are tiny and the operators have many stages.
FEW_PARTITIONS = {
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.leafNodeDefaultParallelism": 3,
}
# Force small tables through the large-scale code paths: many buckets, multiple hops, split blocks and no broadcasts.
LARGE_SCALE_CONF = {
    BUCKET_RECORDS.key: 2000,
    FAN_OUT.key: 4,
    BLOCK_DOCUMENTS.key: 8,
    TILE_BLOCKS.key: 3,
    Limits.BROADCAST_BYTES.key: 100,
    Limits.GROUP_ROWS.key: 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with settings(spark, FEW_PARTITIONS):
        yield


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield
