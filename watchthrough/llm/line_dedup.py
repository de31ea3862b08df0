"""Removal of boilerplate: lines that many documents share. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.skew import salted_join
from watchthrough.llm.text import WHITE_SPACE, ascii_lower, let, null_to_empty
from watchthrough.sources.workspace import materialize


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` and ``n_dropped``: each ``text`` without the lines common in the corpus.

    A line's key is the line without outer ASCII white space and with A to Z in lower case. Keys of at
    least ``min_chars`` code points that occur under ``min_documents`` or more ``doc_id`` values lose all
    their lines, the first one too. The other lines stay untouched and in order.

    Only 128-bit hashes and positions are counted and joined, with the most common lines salted. The
    texts meet their list of dropped positions in one final join.

    A null or empty text is one empty line, and a text that loses every line becomes empty. Every input
    row is returned, however long, and no rows give no rows. Rows that share an id count as one document
    and rows without an id as none, but all of them are cleaned. Other columns are kept, unless they
    have the name of an added one.
    """
    lines = F.split(null_to_empty("text"), "\n")
    version = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    occurrences = materialize(
        documents.select(version.alias("version"), lines.alias("lines"))
        .select("version", F.posexplode("lines").alias("position", "line"))
        .withColumn("key", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("key") >= min_chars)
        .select(
            "version",
            "position",
            F.unhex(F.md5(ascii_lower(F.col("key")))).alias("key"),
        ),
        "lines",
    )
    common = (
        occurrences.groupBy("key")
        .agg(
            F.count_distinct("version.doc_id").alias("documents"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    drops = (
        salted_join(
            occurrences,
            materialize(common, "common-lines"),
            "key",
            "version",
            size="occurrences",
        )
        .groupBy("version")
        .agg(F.collect_set("position").alias("positions"))
    )
    given = documents.drop("kept_text", "n_lines", "n_dropped").alias("given")
    dropped = F.coalesce("drops.positions", F.array().cast("array<int>"))
    return given.join(
        drops.alias("drops"), version == F.col("drops.version"), "left"
    ).select(
        "given.*",
        let(lines, lambda split: _drop_lines_at(split, dropped)).alias("kept_text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(dropped).cast("long").alias("n_dropped"),
    )


def _drop_lines_at(lines: Column, positions: Column) -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.concat_ws("\n", F.transform(kept, lambda position: lines[position]))
