"""Catalog CSV files: RFC 4180 text with a header, read and written by Spark.

Reading goes by each file's own header (column order may differ between
files), keeps white space, treats a quoted field with commas, quotes or line breaks as
one field, and keeps NULL (an empty unquoted field) apart from '' (a
quoted empty field).  One large file is read by many tasks although fields
may hold line breaks: each task reads a range of lines and counts the quotes
in each.  A line with an odd number of them opens or closes a field that
spans lines, so the number of such lines before a line, over the whole file,
tells whether it begins a record and, if not, which record it continues.
Records end with \\n or \\r\\n, and quotes stand only in quoted fields.

Writing encodes each record as one RFC 4180 line with column expressions
(quoting a field when it holds a comma, quote, line break, leading or
trailing white space, or is empty; inner quotes doubled; NULL left empty
and unquoted) and writes the lines as text.  Rows are range-partitioned on
the order column and sorted, so the files hold the records in order, and
the first line of every file is the header.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.operators.marks import flag_marked, marks
from pricetide.session import new_work_dir, written

# Read as NULL only when a field is empty and unquoted: no text equals this.
_NULL_MARK = "\u0000\u0000null\u0000\u0000"
FILE_RECORDS = 50_000
_NEEDS_QUOTES = r'(?U)[",\r\n]|^\s|\s$'


def encode_field(c: Column, quote_all: bool = False) -> Column:
    """One field of a CSV record; NULL becomes an empty unquoted field."""
    s = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    if quote_all:
        return F.when(s.isNull(), F.lit("")).otherwise(quoted)
    needs = s.rlike(_NEEDS_QUOTES) | (s == "")
    return F.when(s.isNull(), F.lit("")).when(needs, quoted).otherwise(s)


def write_csv(df: DataFrame, path: str, columns: list[str], order: str,
              files: int | None = None, quote_all: bool = False) -> None:
    """Write `columns` of `df` as CSV files with a header, records in `order` order.

    Unless `files` sets their number, there are enough for about 50,000 records in each.
    """
    n = files or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-df.count() // FILE_RECORDS))
    header = ",".join(columns)
    record = F.concat_ws(",", *[encode_field(F.col(c), quote_all) for c in columns])
    first_in_file = (F.monotonically_increasing_id()
                     - F.shiftleft(F.spark_partition_id().cast("long"), 33)) == 0
    lines = (df.repartitionByRange(n, order).sortWithinPartitions(order)
             .select(F.when(first_in_file, F.concat(F.lit(header + "\n"), record))
                     .otherwise(record).alias("value")))
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def write_catalog_csv(df: DataFrame, path: str, columns: list[str] | None = None,
                      files: int | None = None) -> None:
    write_csv(df, path, columns or S.CATALOG_ROWS.fieldNames(), "line_no", files)


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files in `path` (or the one file), by their first line, in name order."""
    jvm, found = spark.sparkContext._jvm, {}
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted(f.getPath().toString() for f in fs.listStatus(folder)
                   if f.isFile() and f.getPath().getName()[0] not in "._")
    for file in files:
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
            fs.open(jvm.org.apache.hadoop.fs.Path(file)), "UTF-8"))
        try:
            found.setdefault(lines.readLine() or "", []).append(file)
        finally:
            lines.close()
    return found


def _records(spark: SparkSession, files: list[str]) -> DataFrame:
    """The records of the files below their headers: file, line (where it begins) and text.

    Whole lines stay where they were read.  Quotes are counted without the texts, and only the lines of records that
    span several are brought together.
    """
    path = new_work_dir(spark, "csv-lines")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # Written once, because a second scan of the files may cut them into other ranges.
    (spark.read.text(files, lineSep="\n")
     .select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("range"),
             F.monotonically_increasing_id().alias("place"), (quotes % 2).alias("odd"), F.col("value").alias("text"))
     .write.parquet(path))
    lines = spark.read.schema("file string, range long, place long, odd int, text string").parquet(path)
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range of a file.
    ranges = written(lines.groupBy("file", "range")
                     .agg(F.sum("odd").alias("n_odd"), F.count(F.lit(1)).alias("n_lines"), F.min("place").alias("first"))
                     .withColumns({"odd_before": F.coalesce(F.sum("n_odd").over(earlier), F.lit(0)),
                                   "lines_before": F.coalesce(F.sum("n_lines").over(earlier), F.lit(0))}), "csv-ranges")
    unclosed = ranges.groupBy("file").agg((F.sum("n_odd") % 2).alias("open")).filter("open = 1").limit(5).collect()
    if unclosed:
        raise ValueError(f"quotes are not closed in {', '.join(r['file'] for r in unclosed)}")
    before = Window.partitionBy("file", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    flips = F.col("odd_before") + F.coalesce(F.sum("odd").over(before), F.lit(0))
    # The line that opens a record of several lines has an even number of flips before it, the others one more.
    in_parts = written(lines.select("file", "range", "place", "odd").join(F.broadcast(ranges), ["file", "range"])
                       .withColumn("flips", flips).filter("odd = 1 or flips % 2 = 1")
                       .select("place", F.floor(F.col("flips") / 2).alias("record")), "csv-parts")
    placed = (flag_marked(lines, "place", marks(in_parts, "place"), "in_parts").join(F.broadcast(ranges), ["file", "range"])
              .select("file", (F.col("lines_before") + F.col("place") - F.col("first")).alias("line"), "text", "place",
                      "in_parts").filter("line > 0"))
    joined = (placed.filter("in_parts").join(in_parts, "place").groupBy("file", "record")
              .agg(F.array_sort(F.collect_list(F.struct("line", "text"))).alias("parts"))
              .select("file", F.col("parts")[0]["line"].alias("line"), F.array_join("parts.text", "\n").alias("text")))
    whole = placed.filter("not in_parts").select("file", "line", "text").unionByName(joined)
    return whole.withColumn("text", F.regexp_replace("text", r"\r\z", "")).filter("text <> ''")


def read_csv(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Every field as text, named by its file's header; files must have the same columns in any order.

    `ordered` adds `line_no`, a number that rises with file name and position in the file.
    """
    headers = {h: files for h, files in _headers(spark, path).items() if h}
    if not headers:
        raise ValueError(f"{path} has no CSV file with a header")
    options = {"quote": '"', "escape": '"', "multiLine": "true", "nullValue": _NULL_MARK,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    result = None
    for header, files in headers.items():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
        part = _records(spark, files).select("file", "line", F.from_csv("text", schema, options).alias("fields"))
        part = part.select("fields.*", *([F.col("file").alias("_file"), F.col("line").alias("_line")] if ordered else []))
        result = part if result is None else result.unionByName(part)
    if not ordered:
        return result
    names = sorted(f.rsplit("/", 1)[1] for files in headers.values() for f in files)
    places = spark.createDataFrame(list(enumerate(names)), "_place long, _name string")
    # One short row per file.
    return (result.join(F.broadcast(places), F.url_decode("_file") == F.col("_name"))
            .withColumn("line_no", F.shiftleft("_place", 33) + F.col("_line"))
            .drop("_file", "_line", "_place", "_name"))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalog lines from CSV files, by header name, with line_no as a number.

    Files without line_no get one in file order. Any other missing column is an error.
    """
    numbered = all("line_no" in h for h in _headers(spark, path) if h)
    return S.conform(read_csv(spark, path, ordered=not numbered), S.CATALOG_ROWS, strict=True)
