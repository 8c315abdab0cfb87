"""Weekly sheet exports delivered as CSV files.

Layout: one folder per export, `<root>/export_date=YYYY-MM-DD/*.csv`, each file
with a header row of the raw column names. Partition discovery turns the folder
name into the `export_date` column; every other column is read as text.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlake.functions.text import HeaderCollisionError, clean_header
from sprintlake.sources.tables import sheet_scan


def read_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """All exports under `root`, `export_date` first, other columns as text in header order.

    Quoted fields keep embedded newlines and doubled quotes, so each file is
    read by one task (multi-line records cannot be split) and many weekly files
    load in parallel.
    """
    df = sheet_scan(spark, root)
    rest = [c for c in df.columns if c != "export_date"]
    return df.select(F.col("export_date").cast("date").alias("export_date"), *rest)


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The header row of one CSV file, of which nothing else is read."""
    jvm = spark._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
    try:
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = lines.readLine() or ""
        # A quoted name may hold newlines.
        while text.count('"') % 2 and (more := lines.readLine()) is not None:
            text += f"\n{more}"
    finally:
        stream.close()
    return tuple(next(csv.reader([text]), []))


def read_drifting_exports(spark: SparkSession, root: str) -> DataFrame:
    """All exports under `root`, also where their columns were reordered, respelled or added over time.

    Headers are cleaned as usual; names that then differ only in case are one column, spelled as in the earliest
    file that has it. Columns that a file lacks are NULL, and `export_date` comes first. Files with the same
    header are read together. Two headers of one file that become the same column stop the load before any
    row is read, and the error names the file.
    """
    files = sorted(r.path for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(root).select("path").collect())
    spelled: dict[str, str] = {}
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in files:
        header = _header(spark, path)
        names = [clean_header(name) for name in header]
        if len({name.lower() for name in names}) < len(names):
            raise HeaderCollisionError(f"two headers of {path} become the same column: {header}")
        for name in names:
            spelled.setdefault(name.lower(), name)
        groups.setdefault(header, []).append(path)

    def load(header: tuple[str, ...], paths: list[str]) -> DataFrame:
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        rows = sheet_scan(spark, paths, schema, base=root)
        return rows.select(F.col("export_date").cast("date").alias("export_date"),
                           *(F.col(f"c{i}").alias(spelled[clean_header(name).lower()]) for i, name in enumerate(header)))

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (load(*group) for group in groups.items()))


def write_csv_exports(exports: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Write exports in the layout `read_csv_exports` reads: one CSV file per export date.

    Blanks are kept; NULL and empty text are written as an empty unquoted field.
    """
    (
        exports.repartition("export_date")
        .write.partitionBy("export_date")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode(mode)
        .csv(root)
    )
