"""Text vectors from an encoder that the caller supplies."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from cinelake.operators.common import materialise

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]


def encode_texts(rows: DataFrame, encoder: Encoder, text: str = "description", vector: str = "embedding", batch_size: int = 2000) -> DataFrame:
    """The rows with ``vector``, what ``encoder`` returns for each row's text.

    The encoder runs inside the tasks and gets at most ``batch_size`` texts at a time; it must
    return one vector for each.  The result is computed at once and in full: if any call fails
    or returns another number of vectors, this function fails too and there is no result to store.
    """

    def encode(batches):
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                part = batch.iloc[start : start + batch_size]
                vectors = list(encoder(part[text].tolist()))
                if len(vectors) != len(part):
                    raise ValueError(f"the encoder returned {len(vectors)} vectors for {len(part)} texts")
                yield part.assign(**{vector: pd.Series([[float(x) for x in v] for v in vectors], index=part.index, dtype=object)})

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return materialise(rows.mapInPandas(encode, f"{schema}, `{vector}` array<double>"))
