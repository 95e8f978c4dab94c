"""Removing passages of three or more lines that an earlier document already has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def remove_repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with later occurrences of repeated line windows cut out of ``text``.

    A window is ``lines`` consecutive lines that are not blank, compared without
    the spaces around them.  Of equal windows the one in the smallest ``doc_id``
    stays, the first inside a document; all lines under the others go, with the
    blank lines between them, and overlapping windows are merged, so that every
    line still stands where it came first.  A document
    of fewer lines is left alone, a null text stays null, and a text that
    repeats from end to end becomes empty.  Rows equal in ``doc_id`` and text
    count as one document.  All other columns are kept as they are;
    ``n_lines`` and ``n_removed`` count the lines there were and those cut.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(row.alias("row"), F.xxhash64("doc_id", "text").alias("doc"),
                        F.split("text", "\n").alias("lines"))
    filled = F.filter(F.transform("lines", lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line"))),
                      lambda x: x["line"] != "")
    windowed = keyed.select("doc", F.col("row.doc_id").alias("doc_id"), filled.alias("filled")).where(
        F.size("filled") >= lines)
    content = [F.get("filled", F.col("k") + i)["line"] for i in range(lines)]
    windows = windowed.withColumn("k", F.explode(F.sequence(F.lit(0), F.size("filled") - lines))).select(
        "doc", F.struct("doc_id", "doc", "k").alias("place"),
        F.get("filled", "k")["at"].alias("first"), F.get("filled", F.col("k") + lines - 1)["at"].alias("last"),
        F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit(lines), *content).alias("h2"))
    repeated = windows.groupBy("h1", "h2").agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1")
    covered = (windows.join(repeated, ["h1", "h2"]).where("place <> kept")
               .groupBy("doc").agg(F.flatten(F.collect_list(F.sequence("first", "last"))).alias("covered")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    cut = keyed.join(covered, "doc", "left").select("row", "lines", "covered", left.alias("left"))
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n"))
    others = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    n_lines = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines"))
    removed = F.when(F.col("covered").isNull(), 0).otherwise(F.size("lines") - F.size("left"))
    return cut.select(*others, n_lines.alias("n_lines"), removed.alias("n_removed"))
