"""CSV export of warehouse tables in the dialect of Python's csv module.

Fields are comma-separated; fields holding a comma, quote or line break are
quoted and quotes inside are doubled; lines end in CR LF while line breaks
inside a quoted field are kept as they are; NULL and '' are both empty;
booleans print as True and False; decimals keep their scale; dates print as
yyyy-MM-dd; leading and trailing spaces are kept. Rows are sorted by the
table's key.

Each line is built by built-in expressions and written with the text writer,
so the formatting runs in generated code on the executors and embedded line
breaks survive byte for byte (Spark's CSV writer would rewrite them to the
line separator). A large table becomes a folder of part files under the names that
the writer gives them; in name order they concatenate to one CSV file, header first.
A small one becomes a plain file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.store import new_run_id

LINE_END = "\r\n"

READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": LINE_END,
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# A field is quoted when it holds the separator, the quote or a line break.
NEEDS_QUOTES = '[,"\r\n]'


def csv_field(value: Column) -> Column:
    """One field: quoted and with doubled quotes when needed, NULL as ''."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(value, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(value.rlike(NEEDS_QUOTES), quoted).otherwise(value), F.lit(""))


def field_text(df: DataFrame, field: T.StructField) -> Column:
    """The text of a column: booleans as True/False, others as Spark casts them."""
    col = df[field.name]
    if isinstance(field.dataType, T.BooleanType):
        return F.when(col, F.lit("True")).when(~col, F.lit("False"))
    return col.cast("string")


def csv_line(df: DataFrame) -> Column:
    """Each row of ``df`` as a CSV line without its end."""
    fields = [csv_field(field_text(df, f)) for f in df.schema.fields]
    line = F.concat_ws(",", *fields)
    if len(fields) == 1:
        line = F.when(line == "", F.lit('""')).otherwise(line)
    return line


def header_line(columns: list[str]) -> str:
    """The header line, quoted by the same rule as the data."""
    def quote(name: str) -> str:
        if any(c in name for c in ',"\r\n'):
            return '"' + name.replace('"', '""') + '"'
        return name
    line = ",".join(quote(c) for c in columns)
    return '""' if line == "" and len(columns) == 1 else line


def export_csv(df: DataFrame, path: str, sort_cols: list[str], single_file: bool = False) -> None:
    """Write ``df`` sorted by ``sort_cols`` as CSV to ``path``, replacing an earlier export.

    The header row sorts before every data row, so it opens the first part
    file. Without ``single_file`` the sort range-partitions the rows and each
    task writes one part file, part files in key order. With ``single_file`` one task
    writes all rows, and ``path`` is a file; use it only for tables of bounded size.
    """
    spark = df.sparkSession
    own = f"{path}.{new_run_id()}"  # a folder of this call
    # The sort reads its input twice, first to find the ranges of keys; so rows are computed once, into files.
    places = [f"_{i}" for i in range(len(df.columns))]
    df.toDF(*places).write.parquet(f"{own}/rows")
    rows = spark.read.schema(df.toDF(*places).schema).parquet(f"{own}/rows")
    header = spark.range(1).select(
        F.lit(0).alias("_pos"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])
    ordered = header.unionByName(rows.select(F.lit(1).alias("_pos"), "*")).orderBy(
        "_pos", *[F.col(places[df.columns.index(c)]).asc_nulls_first() for c in sort_cols])
    lines = ordered.select(F.when(F.col("_pos") == 0, F.lit(header_line(df.columns)))
                           .otherwise(csv_line(ordered.drop("_pos"))).alias("value"))
    if single_file:
        lines.coalesce(1).write.option("lineSep", LINE_END).text(f"{own}/file")
        _replace_file(spark, part_files(spark, f"{own}/file")[0], path)
    else:
        lines.write.mode("overwrite").option("lineSep", LINE_END).text(path)
    fs, folder = _file_system(spark, own)
    fs.delete(folder, True)


def _replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move one file to ``target`` in a single step; readers see the old file or the new one."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    old, new = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        old.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(old, context.makeQualified(new), options)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def part_files(spark: SparkSession, path: str) -> list[str]:
    """The part files of an export, in name order, or its only file."""
    fs, hpath = _file_system(spark, path)
    if fs.getFileStatus(hpath).isFile():
        return [path]
    names = [s.getPath().toString() for s in fs.listStatus(hpath)
             if s.getPath().getName().startswith("part-")]
    return sorted(names)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the same dialect and the table's schema.

    Only the first part file carries the header; it is read with the header
    option and the other parts without it.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType)
                      else f.dataType, True) for f in schema.fields])
    files = part_files(spark, path)

    def reader(header: bool):
        return spark.read.schema(text_schema).options(**READ_OPTIONS).option(
            "header", str(header).lower())
    df = reader(True).csv(files[0])
    if len(files) > 1:
        df = df.unionByName(reader(False).csv(files[1:]))
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            cols.append((F.col(f.name) == F.lit("True")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
