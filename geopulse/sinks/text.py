"""Text writers: plain line folders and the sorted tab-separated sentiment report.

The text writer is used instead of CSV because the CSV writer trims and
quotes values; report lines must hold the values exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, out: str) -> None:
    """Writes the single string column ``value`` as text parts to the folder ``out``, which must not exist yet."""
    df.select("value").write.option("lineSep", "\n").text(out)


def report_lines(report: DataFrame, keys: list[str], value: str) -> DataFrame:
    cols = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys + [value]]
    return report.select(*keys, F.concat_ws("\t", *cols).alias("value"))


def write_sorted_report(
    report: DataFrame,
    out: str,
    keys: tuple[str, ...] = ("place_name", "weekday"),
    value: str = "polarity_sum",
) -> None:
    """Writes ``key<TAB>...<TAB>value`` lines sorted by the keys as text, no header.

    Parts are sorted and so are their names: one after the other, they are the report.
    """
    write_lines(report_lines(report, list(keys), value).orderBy(*keys), out)
