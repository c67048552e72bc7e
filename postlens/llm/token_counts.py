"""How many tokens each text has, without encoding it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from postlens.llm.encoding import batches_of, plain_strings
from postlens.llm.transducer import TokenCounter


#: Text that is counted at once, which bounds a task's memory.
SLICE_BYTES = 1_000_000


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text under a byte-level BPE tokenizer (``doc_id, n_bytes, n_tokens, over_limit``).

    The tokenizer is compiled into finite-state machines that count tokens (see
    ``transducer``).  One row per input row, in one pass without a shuffle.  A
    null text counts as empty and has no tokens; repeated rows stay; a null id
    stays null; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json)
        for batch in batches:
            texts = plain_strings(batch.column(1))
            tokens = [counter.count(part.to_pylist()) for part in batches_of(texts, SLICE_BYTES)]
            tokens = np.concatenate([np.zeros(0, np.int64), *tokens])
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.record_batch([batch.column(0), n_bytes, pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
