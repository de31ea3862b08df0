"""Dictionary encoding of wide, low-cardinality columns to reduce shuffle size."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.sources.workspace import materialize


class Codebook:
    """Reversible encoding of a DataFrame's ``columns`` as a surrogate key, ``code``, aliased to ``name``.

    The code is a hash, so encoding needs no join. It is checked for collisions across all distinct
    values in the DataFrame, including nulls, so grouping by it is exact.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], name: str):
        self._name = name
        for seed in count():
            # xxhash64 skips nulls, so hash a null indicator for each column as well.
            self.code = F.xxhash64(
                F.lit(seed), *columns, *map(F.isnull, columns)
            ).alias(name)
            self._entries = materialize(
                df.select(*columns).distinct().select("*", self.code), "codes"
            )
            if self._entries.groupBy(name).count().filter("count > 1").isEmpty():
                break

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the code column in ``df`` with the original columns."""
        return df.join(self._entries, self._name).drop(self._name)
