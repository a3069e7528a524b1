"""The table of repeated tokens against exact counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillroll.llm.repeats import are_repeated, find_repeated, group_bits
from tillroll.llm.textbytes import mix


def test_table_grows_with_the_text(spark):
    small, large = (spark.range(n).selectExpr("repeat('x', 1000000) as text") for n in (1, 2000))
    assert group_bits(large) == group_bits(small) + 5


def test_tokens_that_occur_once_are_seldom_taken_for_repeated_ones(spark):
    many = 1 << 20

    def tokens(batch: pa.RecordBatch):
        for i in batch.column("id").to_pylist():  # the first 10,000 numbers occur in every row
            yield mix(np.append(np.arange(10_000), np.arange(many) + (i + 1) * many).astype(np.uint64))

    table = find_repeated(spark.range(8), tokens, 25)
    assert are_repeated(mix(np.arange(10_000, dtype=np.uint64)), table).all()
    alone = mix(np.arange(many, 9 * many, dtype=np.uint64))
    assert are_repeated(alone, table).mean() < 0.001
