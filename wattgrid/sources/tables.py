"""Readers for the input tables (Parquet or CSV with a header row).

* Types come from :mod:`wattgrid.sources.schemas`, never from inference.
* Columns are matched by name.  For CSV every column is read as text and cast
  by name, so the header order is free and a value that does not fit its type
  can be quarantined instead of silently becoming null.
* Floating-point ``NaN`` becomes ``NULL`` on load, because ``avg`` and friends
  propagate ``NaN``; :func:`read_raw` keeps it for profiling.
* ``with_order=True`` adds ``_src_file`` and ``_src_row``, the position of a
  row in its input, for operators that keep "the first row in source order".
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.session import with_tasks
from wattgrid.sources.schemas import REQUIRED, SCHEMAS

ORDER = ["_src_file", "_src_row"]

#: Rows of the two largest tables that one task of a shuffle may hold; weather rows are wider.
TASK_ROWS = {"meter_readings": 500_000, "weather_forecast": 200_000}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def _scan(spark: SparkSession, data_dir: str, name: str, fmt: str) -> DataFrame:
    schema = SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        # Without a schema and without inference every column is text and is
        # named from the header, so columns can be picked by name.
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def _q(name: str) -> str:
    return f"`{name}`"


def _typed_exprs(name: str, fmt: str, nan_as_null: bool) -> tuple[list[str], str]:
    """SQL projections typing each column, and the condition of rows that fit.

    Built as SQL text so a wide table costs one call to the JVM, not one per
    column and function.
    """
    exprs, fits = [], []
    for f in SCHEMAS[name]:
        c = _q(f.name)
        if fmt == "csv":
            cast = f"try_cast({c} AS {f.dataType.simpleString()})"
            fits.append(f"({c} IS NULL OR {cast} IS NOT NULL)")
            c = cast
        if nan_as_null and isinstance(f.dataType, T.DoubleType):
            c = f"nanvl({c}, CAST(NULL AS DOUBLE))"
        exprs.append(f"{c} AS {_q(f.name)}")
    fits += [f"{_q(k)} IS NOT NULL" for k in REQUIRED[name]]
    return exprs, " AND ".join(fits) if fits else "TRUE"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The table as stored, typed by name, NaN kept, nothing removed."""
    exprs, _ = _typed_exprs(name, fmt, nan_as_null=False)
    return _scan(spark, data_dir, name, fmt).selectExpr(*exprs)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    fmt: str = "parquet",
    with_order: bool = False,
    nan_as_null: bool = True,
    fitting_only: bool = False,
) -> DataFrame:
    """All rows, typed and matched by column name; a value that does not fit its type is null.

    Loaders that put aside what does not fit (:func:`quarantined`) ask for the fitting rows only.
    """
    raw = _scan(spark, data_dir, name, fmt)
    exprs, fits = _typed_exprs(name, fmt, nan_as_null)
    if with_order:
        row = "_metadata.row_index" if fmt == "parquet" else "monotonically_increasing_id()"
        exprs += ["_metadata.file_path AS _src_file", f"{row} AS _src_row"]
    return (raw.where(fits) if fitting_only else raw).selectExpr(*exprs)


def as_delivered(raw: DataFrame) -> DataFrame:
    """A freshly read file table with all its columns, undeclared ones included.

    NaN becomes null and the source order is added, as jobs that take the first row need it.
    Pass the result to :meth:`Tables.using`.
    """
    doubles = [f.name for f in raw.schema if isinstance(f.dataType, T.DoubleType)]
    clean = raw.select("*", F.col("_metadata.file_path").alias("_src_file"), F.col("_metadata.row_index").alias("_src_row"))
    return clean.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in doubles})


def quarantined(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Rows that do not fit the declared schema, with their raw values."""
    _, fits = _typed_exprs(name, fmt, nan_as_null=False)
    return _scan(spark, data_dir, name, fmt).where(f"NOT ({fits})")


def tasks_for(spark: SparkSession, data_dir: str) -> int:
    """How many tasks the shuffles of a data folder need, so that a task's share does not grow with the tables."""
    tasks = 1
    for name, most in TASK_ROWS.items():
        try:
            # The files' footers hold the row counts.
            tasks = max(tasks, -(-_scan(spark, data_dir, name, "parquet").count() // most))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return tasks


class Tables:
    """Lazy access to the input tables of one data folder.

    ``blocks`` optionally restricts every table that has ``data_block_id`` to
    those blocks; the filter is a literal ``IN`` list, so it reaches the scan
    (and prunes partitions of block-partitioned inputs).

    Parquet tables are read in a session whose shuffles have enough tasks for their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        fmt: str = "parquet",
        blocks=None,
        frames: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.blocks = None if blocks is None else sorted({int(b) for b in blocks})
        self.frames = dict(frames or {})
        self._memo: dict = {}

    def memo(self, key, build):
        """Build a derived DataFrame once per Tables; later calls reuse it.

        Reusing one DataFrame object keeps plans small to build and lets Spark
        reuse the exchanges of identical sub-plans within one query.
        """
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def session(self) -> SparkSession:
        """The session that the tables are read in."""
        parquet = self.fmt == "parquet"
        return self.memo("session", lambda: with_tasks(self.spark, tasks_for(self.spark, self.data_dir)) if parquet else self.spark)

    def only(self, blocks) -> "Tables":
        """The same tables restricted to the given block numbers."""
        return Tables(self.spark, self.data_dir, self.fmt, blocks, self.frames)

    def using(self, **frames: DataFrame) -> "Tables":
        """The same tables with some replaced by given DataFrames (already typed)."""
        return Tables(self.spark, self.data_dir, self.fmt, self.blocks, {**self.frames, **frames})

    def _restrict(self, df: DataFrame) -> DataFrame:
        if self.blocks is None or "data_block_id" not in df.columns:
            return df
        return df.where(F.col("data_block_id").isin(self.blocks))

    def __call__(self, name: str, *, with_order: bool = False) -> DataFrame:
        if name in self.frames:
            return self.memo(("frame", name), lambda: self._restrict(self.frames[name]))
        return self.memo(
            ("table", name, with_order),
            lambda: self._restrict(read_table(self.session(), self.data_dir, name, fmt=self.fmt, with_order=with_order)),
        )

    def raw(self, name: str) -> DataFrame:
        return self.memo(("raw", name), lambda: self._restrict(read_raw(self.session(), self.data_dir, name, self.fmt)))
