"""Reading, typing, profiling and storing the marketplace tables.

Tables live in a folder as ``<folder>/<table>.parquet`` (a file or a folder of
part files).  Readers always pass the declared schema, so a stray column or a
changed type fails at read time instead of deep inside a report.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tiffin.sources.schemas import (
    BEHAVIOR,
    CONVERTED_COLUMNS,
    CUSTOMERS,
    ORDERS,
    PARTNERS,
    PAYMENTS,
    RATINGS,
    RAW_SCHEMAS,
    RESTAURANTS,
    TABLE_NAMES,
    TYPED_SCHEMAS,
)

# Session setting naming the shared folder where jobs store their tables.
STORE_CONF = "spark.tiffin.store"

# Money exported as text: optional sign, digits, optional point with up to two decimals.
MONEY_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{0,2})?$"


# Field of ``Tables`` -> stored table name.
_TABLE_OF_FIELD = {
    "orders": ORDERS,
    "customers": CUSTOMERS,
    "restaurants": RESTAURANTS,
    "partners": PARTNERS,
    "payments": PAYMENTS,
    "ratings": RATINGS,
    "behavior": BEHAVIOR,
}


class Tables:
    """The seven marketplace tables as DataFrames.

    Each table may be given as a DataFrame or as a function that builds one;
    a function is called on first use only, so a report that needs two tables
    never plans the other five.
    """

    FIELDS = tuple(_TABLE_OF_FIELD)

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(self.FIELDS) - set(tables)
        if missing:
            raise TypeError(f"missing tables: {sorted(missing)}")
        self._sources = tables
        self._built: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.FIELDS:
            raise AttributeError(name)
        if name not in self._built:
            source = self._sources[name]
            self._built[name] = source if isinstance(source, DataFrame) else source()
        return self._built[name]

    def by_name(self) -> dict[str, DataFrame]:
        """Map of stored table name (e.g. ``delivery_orders``) to DataFrame."""
        return {_TABLE_OF_FIELD[f]: getattr(self, f) for f in self.FIELDS}

    @classmethod
    def from_names(cls, frames: dict[str, DataFrame | Callable[[], DataFrame]]) -> "Tables":
        return cls(**{attr: frames[name] for attr, name in _TABLE_OF_FIELD.items()})


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schema or RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, typed: bool = False) -> Tables:
    """Read all seven tables from ``folder``; ``typed=True`` reads tables already conformed."""
    schemas = TYPED_SCHEMAS if typed else RAW_SCHEMAS
    return Tables.from_names({n: (lambda n=n: read_table(spark, folder, n, schemas[n])) for n in TABLE_NAMES})


def input_state(spark: SparkSession, folder: str, names: Iterable[str] = TABLE_NAMES) -> str:
    """A short text that changes when any file of the named tables is added, removed or rewritten.

    Only the files' names, sizes and times are read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([table_path(folder, n) for n in names])
        .select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    )
    r = files.agg(F.count("h").alias("n"), F.bit_xor("h").alias("h")).first()
    return f"{r.n}-{r.h or 0:x}"


# Commas between fields, quotes doubled inside quotes, and \\N for a missing value.
# Line breaks inside quotes are data, so a file is read by one task: export many files.
CSV_FORMAT = {
    "header": True,
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the CSV export ``<folder>/<name>.csv`` (a file or a folder of them) with all columns as text."""
    text = StructType([StructField(f.name, StringType(), True) for f in RAW_SCHEMAS[name].fields])
    return spark.read.schema(text).options(**CSV_FORMAT, multiLine=True).csv(f"{folder.rstrip('/')}/{name}.csv")


def typed_from_text(name: str) -> list[Column]:
    """The typed columns of a table read as text; what does not fit its type becomes null."""
    converted = CONVERTED_COLUMNS.get(name, {})
    return [
        (money_text(f.name) if f.name in converted else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in TYPED_SCHEMAS[name].fields
    ]


def money_text(c: Column | str) -> Column:
    """Money exported as text -> decimal(22,2); anything not plainly a number becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(MONEY_TEXT_PATTERN), trimmed.try_cast(DecimalType(22, 2)))


def conform_types(df: DataFrame, name: str) -> DataFrame:
    """Cast a raw table to its typed schema, in one projection (no shuffle)."""
    converted = CONVERTED_COLUMNS.get(name, {})
    if not converted and [(f.name, f.dataType) for f in df.schema.fields] == [
        (f.name, f.dataType) for f in TYPED_SCHEMAS[name].fields
    ]:
        return df
    cols = []
    for f in TYPED_SCHEMAS[name].fields:
        if f.name in converted:
            cols.append(money_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(cols)


def failed_conversions(name: str) -> Column:
    """Per-row count of non-null raw values that ``conform_types`` turns into null."""
    checks = [
        (F.col(c).isNotNull() & money_text(c).isNull()).cast("int") for c in CONVERTED_COLUMNS.get(name, {})
    ]
    if not checks:
        return F.lit(0)
    total = checks[0]
    for c in checks[1:]:
        total = total + c
    return total


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column: table_name, column_name, position, data_type, row_count, null_count.

    One aggregate pass counts rows and the nulls of every column; ``stack`` then
    turns the single wide row into one row per column.
    """
    cols = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(cols)],
    )
    pairs = ", ".join(
        f"{i + 1}, '{f.name.lower()}', '{f.dataType.simpleString()}', _n{i}" for i, f in enumerate(cols)
    )
    return agg.selectExpr(
        f"'{name.lower()}' AS table_name",
        "_rows AS row_count",
        f"stack({len(cols)}, {pairs}) AS (position, column_name, data_type, null_count)",
    ).select(
        "table_name",
        "column_name",
        F.col("position").cast("int").alias("position"),
        "data_type",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
    )


def store_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and job progress.

    ``spark.tiffin.store`` if set, else the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), else, on a single machine, a folder under the SQL
    warehouse.  On a cluster one of the two settings must name a folder that every
    executor can reach.
    """
    root = spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {STORE_CONF} or spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tiffin"
    return root.rstrip("/")


def scoped_store(spark: SparkSession, source: str) -> str:
    """Store folder for tables derived from one input folder.

    Jobs that keep progress (streams, incremental merges) must not mix inputs,
    so their output lives under a folder named after the input.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{store_root(spark)}/{tag}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for plans that read it several times."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{store_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.parquet(path) if partition_by else spark.read.schema(df.schema).parquet(path)


# Independent SQL (DuckDB) over the raw tables, for tests.
def _money_text_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '{MONEY_TEXT_PATTERN}') THEN TRY_CAST({t} AS DECIMAL(22,2)) END"


def _failed_sql(name: str) -> str:
    checks = [f"({c} IS NOT NULL AND ({_money_text_sql(c)}) IS NULL)" for c in CONVERTED_COLUMNS.get(name, {})]
    if not checks:
        return "0"
    return " + ".join(f"SUM(CASE WHEN {x} THEN 1 ELSE 0 END)" for x in checks)


LOAD_TYPED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST({_failed_sql(n)} AS BIGINT) AS failed_values FROM {n}"
    for n in TABLE_NAMES
)


def _typed_column_sql(name: str, column: str) -> str:
    return _money_text_sql(column) if column in CONVERTED_COLUMNS.get(name, {}) else column


PROFILE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(COUNT(*) - COUNT({_typed_column_sql(n, f.name)}) AS BIGINT) AS null_count FROM {n}"
    for n in TABLE_NAMES
    for i, f in enumerate(TYPED_SCHEMAS[n].fields)
)
