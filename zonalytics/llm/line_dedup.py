"""Removal of line passages that occur earlier in a corpus.

Every three consecutive lines form a window.  A window whose lines also
stand earlier (in a document of smaller id, or higher up in the same one)
is a repeat, and the lines that repeats cover are removed.

One aggregate finds the first place of each distinct window; what a document
holds beside its own first places are repeats.  So no group of equal windows
is ever gathered, however common a passage is.  Only SQL functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.rows import free_name, let, save, with_row_key

#: Splits before each line that has more than white space, so that blank lines stay with the line above.
BEFORE_LINE = r"\n(?=[^\n]*\S)"


def _units(text: Column) -> Column:
    """The lines of a text, each with the blank lines after it; the first one also has those before it."""

    def with_start(lines: Column) -> Column:
        first = F.array(F.concat(F.get(lines, 0), F.lit("\n"), F.get(lines, 1)))
        joined = F.concat(first, F.slice(lines, 3, F.greatest(F.size(lines), F.lit(2)) - 2))
        return F.when((F.size(lines) > 1) & ~F.get(lines, 0).rlike(r"\S"), joined).otherwise(lines)

    return let(F.split(text, BEFORE_LINE), with_start)


def _windows(lines: Column, size: int) -> Column:
    """Digests of all runs of ``size`` lines; white space around a line doesn't count."""
    return let(
        F.transform(lines, lambda line: F.md5(F.regexp_replace(line, r"^\s+|\s+$", ""))),
        lambda sums: F.when(
            F.size(sums) >= size,
            F.transform(
                F.sequence(F.lit(0), F.size(sums) - size),
                lambda i: F.unhex(F.md5(F.concat(*(F.get(sums, i + k) for k in range(size))))),
            ),
        ),
    )


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3
) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text_col``, and two columns more.

    ``n_lines`` counts a text's lines that aren't blank, ``n_removed_lines``
    those removed.  Texts of fewer than ``size`` lines, empty and null ones
    stay as they are.  Rows with a null or repeated id count as documents of
    their own.  If ``docs`` has a column of such a name, underscores are
    added to the new one.
    """
    key = free_name(docs, "row_key")
    own = [free_name(docs, n) for n in ("line_units", "first_places", "n_lines", "n_removed_lines")]
    units, places, n_lines, n_removed = own
    keyed = with_row_key(docs, id_col, text_col, key)

    windows = keyed.select(
        F.col(key).alias("key"), F.posexplode(_windows(_units(F.col(text_col)), size)).alias("at", "window")
    )
    firsts = windows.groupBy("window").agg(F.min(F.struct("key", "at")).alias("first"))
    by_doc = save(
        firsts.groupBy(F.col("first.key").alias(key)).agg(F.collect_list("first.at").alias(places)), "line-windows"
    )

    last = F.size(units) - size
    none = F.array().cast("array<int>")
    repeats = F.when(last >= 0, F.array_except(F.sequence(F.lit(0), last), F.coalesce(F.col(places), none)))
    covered = F.flatten(F.transform(repeats, lambda i: F.sequence(i, i + (size - 1))))
    stay = F.array_except(F.sequence(F.lit(0), F.size(units) - 1), covered)
    text = let(F.col(units), lambda u: F.array_join(F.transform(stay, lambda i: F.get(u, i)), "\n"))
    changed = F.size(repeats) > 0
    return (
        keyed.join(by_doc, key, "left")
        .withColumn(units, _units(F.col(text_col)))
        .withColumn(n_lines, F.coalesce(F.size(F.filter(units, lambda u: u.rlike(r"\S"))), F.lit(0)))
        .withColumn(n_removed, F.when(changed, F.size(F.array_distinct(covered))).otherwise(0))
        .withColumn(text_col, F.when(changed, text).otherwise(F.col(text_col)))
        .select(*docs.columns, n_lines, n_removed)
    )
