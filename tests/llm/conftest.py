import pytest

from roadloom.llm import (
    alignment,
    bwt,
    classifier,
    components,
    fingerprints,
    lexical,
    near_duplicates,
    repeats,
    search,
    sharding,
    token_counts,
)
from roadloom.operators import ordering, skew

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Partitioning and batching thresholds, lowered so that small test inputs reach them.
SMALL_LIMITS = [
    (alignment, "FAN_IN", 3),
    (bwt, "BLOCK_ROWS", 1500),
    (classifier, "SHARD_EXAMPLES", 50),
    (components, "TASK_LINKS", 60),
    (fingerprints, "BUCKET_FINGERPRINTS", 700),
    (lexical, "BLOCK_BYTES", 900),
    (lexical, "PORTION_BYTES", 300),
    (lexical, "SHARD_POSTINGS", 150),
    (near_duplicates, "BLOCK_SHINGLES", 900),
    (ordering, "BLOCK_ROWS", 7),
    (repeats, "COLLECTION_PIECES", 150),
    (repeats, "TASK_PIECES", 400),
    (repeats, "CROWD_PIECES", 12),
    (search, "SHARD_COMPONENTS", 700),
    (search, "BLOCK_SUMS", 1200),
    (sharding, "PAGE_GROUPS", 2),
    (sharding, "PAGES_PER_READ", 9),
    (skew, "BROADCAST_ROWS", 1),
    (token_counts, "PORTION_BYTES", 300),
]


@pytest.fixture(params=["usual limits", "small limits"])
def limits(request, spark, monkeypatch):
    """Run a test with both default and small limits. Results must not depend on partitioning or batching."""
    if request.param == "small limits":
        for module, name, value in SMALL_LIMITS:
            monkeypatch.setattr(module, name, value)
        spark.conf.set(ARROW_BATCH_SIZE_KEY, 9)
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)
