"""Token counts of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civicflow.llm.arrow_text import add_columns
from civicflow.llm.tokens import encoder


def count_tokens(documents: DataFrame, tokenizer: str, limit: int, column: str = "text") -> DataFrame:
    """Append ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) to every row.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file that every
    executor can open.  Batches are cut by bytes, long texts between words,
    and only lengths leave the Python side.  A null or empty text has no
    bytes and no tokens; repeated rows are counted each for itself.
    """
    def start():
        own = encoder(tokenizer)

        def count(texts: pa.Array) -> list:
            n_bytes = pc.binary_length(texts.fill_null("")).cast(pa.int64())
            n_tokens = own.lengths(texts)
            return [n_bytes, pa.array(n_tokens, pa.int64()), pa.array(np.asarray(n_tokens > limit))]
        return count

    return add_columns(documents, "n_bytes long, n_tokens long, over_limit boolean", start, column)
