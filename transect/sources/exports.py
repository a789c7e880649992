"""Delimited text exports: headed CSV from the field app, the genotyping sheet and TSV hits.

Columns are matched by header name (not position) against a declared schema. Every cell is read
as text, trimmed of surrounding white space, and the missing-value tokens become null before
the declared type is applied leniently (text that is not a number becomes null).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from transect.functions import blank_to_null, plain_number
from transect.sources.snapshots import first_line, save_snapshot


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    null_tokens: Sequence[str] = ("", "NA"),
    sep: str = ",",
    multiline: bool = True,
    with_place: bool = False,
) -> DataFrame:
    """Read headed delimited files with a declared schema matched by header name.

    Quoted cells may hold separators, doubled quotes and line breaks (``multiline`` keeps such
    a cell in one record; it also makes each file one split, so large exports should come as
    many files). Files may have their columns in different orders: only their first lines are read
    to find out, and files with one header are read together. A declared column missing from a
    header is an error. Folders are searched with their sub-folders. ``with_place`` adds the
    column ``place``, which sorts in file order (see ``_place``).
    """
    paths = path if isinstance(path, str) else list(path)
    alike: dict[str, list[str]] = {}
    for file in sorted(spark.read.option("recursiveFileLookup", True).text(paths).inputFiles()):
        header = first_line(spark, file)
        if header is not None:
            alike.setdefault(header, []).append(file)
    parts = [_read_alike(spark, files, schema, null_tokens, sep, multiline, with_place) for files in alike.values()]
    if not parts:
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("place", F.lit(None).cast(PLACE)) if with_place else empty
    return reduce(DataFrame.union, parts)


PLACE = "struct<file: string, block: bigint, line: bigint>"


def _place() -> Column:
    """Where a row stands: its file's path, its split within the file, and a number that grows by
    one from row to row within the split."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"))


def _read_alike(
    spark: SparkSession, files: list[str], schema: StructType, null_tokens: Sequence[str], sep: str, multiline: bool,
    with_place: bool,
) -> DataFrame:
    """Read files that share one header; the result has the columns of ``schema`` in its order."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(files)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"export lacks declared columns: {missing}")
    cols = []
    for f in schema.fields:
        text = blank_to_null(F.col(f"`{f.name}`"), null_tokens)
        if isinstance(f.dataType, StringType):
            value = text
        elif isinstance(f.dataType, DoubleType):
            value = plain_number(text)
        else:
            value = text.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    if with_place:
        cols.append(_place().alias("place"))
    return raw.select(*cols)


def import_export(
    spark: SparkSession, path: str | Sequence[str], schema: StructType, target: str, order_column: str = "export_row",
    null_tokens: Sequence[str] = ("", "NA"),
) -> str:
    """Write a CSV export as a new Parquet table under ``target``; returns its path.

    If ``schema`` has ``order_column``, it is filled with the rows' places in file order, from 1 on
    and with files in the order of their names, whatever the export itself holds there.
    """
    if order_column not in schema.names:
        return save_snapshot(read_delimited(spark, path, schema, null_tokens), target)
    cells = StructType([f for f in schema.fields if f.name != order_column])
    # Written first, so that the line numbers are fixed before they are counted.
    rows = spark.read.parquet(save_snapshot(
        read_delimited(spark, path, cells, null_tokens, with_place=True), f"{target}-as-read"))
    return save_snapshot(number_by_place(rows, order_column).select(*schema.names), target)


def number_by_place(rows: DataFrame, name: str) -> DataFrame:
    """Number rows from 1 on in the order of their ``place``. Only the row counts of the files are
    gathered, one row per file, and every task gets them all; the rows stay where they are."""
    splits = rows.groupBy(F.col("place.file").alias("file"), F.col("place.block").alias("block")).agg(
        F.min("place.line").alias("first"), F.count("*").alias("n"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    splits = F.broadcast(splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    numbered = rows.join(splits, (F.col("place.file") == splits["file"]) & (F.col("place.block") == splits["block"]))
    return numbered.select(*rows.columns, (F.col("before") + F.col("place.line") - F.col("first") + 1).alias(name))


def read_field_export_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Collection records from headed CSV exports of the field app."""
    from transect.schemas import FIELD_SAMPLING

    return read_delimited(spark, path, schema or FIELD_SAMPLING)


def read_genotype_sheet_csv(spark: SparkSession, path: str | Sequence[str], null_tokens=("", "NA", "#N/A")) -> DataFrame:
    """The genotyping sheet exported as CSV; cells stay text (cleaning parses the PCR column)."""
    from transect.schemas import GENOTYPE_SHEET

    return read_delimited(spark, path, GENOTYPE_SHEET, null_tokens=null_tokens)


def read_blast_tsv(spark: SparkSession, path: str | Sequence[str], order_column: str = "hit_row") -> DataFrame:
    """Headed tab-separated sequence hits, with a column that sorts in file order.

    Cells are taken as they are, quotes and surrounding blanks included; empty cells and ``NA`` are
    null, and so are declared columns that the header lacks. A tab, line break or backslash inside a cell is written ``\\t``, ``\\n``, ``\\r`` or ``\\\\``.
    """
    from transect.schemas import BLAST_HITS

    raw = (
        spark.read.option("header", True).option("sep", "\t").option("quote", "")
        .csv(path if isinstance(path, str) else list(path))
    )
    columns = []
    for field in BLAST_HITS.fields:
        if field.name != "hit_row":
            cell = F.col(field.name) if field.name in raw.columns else F.lit(None).cast("string")
            cell = _unescaped(F.when(~cell.isin("", "NA"), cell))
            if isinstance(field.dataType, DoubleType):
                cell = plain_number(cell)
            elif not isinstance(field.dataType, StringType):
                cell = cell.try_cast(field.dataType)
            columns.append(cell.alias(field.name))
    return raw.select(*columns, _place().alias(order_column))


def _unescaped(cell: Column) -> Column:
    """Undo the backslash escapes of a tab-separated cell."""
    def plain(part: Column) -> Column:
        for written, meant in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
            part = F.replace(part, F.lit(written), F.lit(meant))
        return part

    return F.array_join(F.transform(F.split(cell, r"\\\\", -1), plain), "\\")
