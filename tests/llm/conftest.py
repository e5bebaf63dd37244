import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as at scale."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that maps a full text to token ids using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
