"""Item co-occurrence counts within baskets, such as titles in viewing histories."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_co_occurrences(
    baskets: DataFrame, items: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``viewers`` for each (``item``, ``other``) pair that shares a basket, grouped by ``keys``.

    ``baskets`` has an array column of distinct items, named by ``items``, and a ``viewers`` weight. Each
    pair is returned in both orders, and an item paired with itself gives its total viewer count.

    This is the product of the sparse basket-by-item matrix with its transpose. Each task multiplies
    one Arrow batch at a time and emits only the non-zero sums. Baskets are never exploded into pairs,
    so even with very large baskets a batch emits at most one row per pair in the catalogue.
    """
    keys = list(keys)

    # Nested functions are serialized with the task, so executors don't need the library installed.
    def iter_product_rows(
        codes: np.ndarray, sizes: np.ndarray, weights: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield one row of the matrix product per item code. ``codes`` holds the items flattened in basket order."""
        basket_offsets = np.cumsum(sizes) - sizes
        basket_indices = np.repeat(np.arange(len(sizes)), sizes)
        baskets_by_item = np.split(
            basket_indices[np.argsort(codes)], np.cumsum(np.bincount(codes))[:-1]
        )
        for item_baskets in baskets_by_item:
            lengths = sizes[item_baskets]
            index_in_basket = np.arange(lengths.sum()) - np.repeat(
                np.cumsum(lengths) - lengths, lengths
            )
            paired_codes = codes[
                np.repeat(basket_offsets[item_baskets], lengths) + index_in_basket
            ]
            yield np.bincount(
                paired_codes, weights=np.repeat(weights[item_baskets], lengths)
            ).astype(np.int64)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch[items].value_lengths().to_numpy()
            basket_indices = np.repeat(np.arange(len(sizes)), sizes)
            key_arrays = {name: batch[name].take(basket_indices) for name in keys}
            entries = pa.table({**key_arrays, "item": batch[items].flatten()})
            codes = (
                entries.to_pandas()
                .groupby(entries.column_names, dropna=False, sort=False)
                .ngroup()
                .to_numpy()
            )
            labels = entries.take(np.unique(codes, return_index=True)[1])

            other_codes, counts = [], []
            for row in iter_product_rows(codes, sizes, batch["viewers"].to_numpy()):
                other_codes.append(np.flatnonzero(row))
                counts.append(row[row != 0])
            pairs = labels.take(
                np.repeat(np.arange(len(labels)), [len(row) for row in other_codes])
            )
            pairs = pairs.append_column(
                "other", labels["item"].take(np.concatenate(other_codes))
            )
            yield from pairs.append_column(
                "viewers", pa.array(np.concatenate(counts))
            ).to_batches()

    nonempty = baskets.where(F.size(items) > 0).select(*keys, items, "viewers")
    schema = nonempty.select(
        *keys, F.get(items, 0).alias("item"), F.get(items, 0).alias("other"), "viewers"
    ).schema
    return (
        nonempty.mapInArrow(count_pairs, schema)
        .groupBy(*keys, "item", "other")
        .agg(F.sum("viewers").alias("viewers"))
    )
