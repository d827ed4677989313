"""The long form every operator works on.

A :class:`Dataset` holds one or many tables at once, told apart by the key
columns ``by``: a single DataFrame profiled on its own has the key
``dataset`` (a literal name); uploaded CSV files are keyed by ``upload_id``;
served profile requests by ``request_id``.  Each table is described by

* ``columns``: by, ordinal, column_name, dtype, is_numeric -- one row per column;
* ``rows``: by, n_rows -- one row per table, also for empty tables;
* ``cells``: by, ordinal, x, key -- one row per cell; ``x`` is the value as a
  double for numeric columns (NULL when missing or not numeric) and ``key`` a
  text that is equal exactly for equal non-missing values (NULL when missing);
* ``vectors``: by, v -- one row per table row, ``v[ordinal]`` the numeric value
  of each column (NULL when missing or not numeric), for pairwise statistics.

Uploaded files also have ``texts``: by, ordinal, cell, key, n -- one row per distinct
text of a column, with how many of its cells hold it.  These are far fewer than the
cells, so whatever doesn't need whole records is worked out from them.

Because every statistic is a ``groupBy(by + [ordinal])`` aggregate, the same
plan profiles one table or thousands of files in a single job, and no group
ever holds more than the partial aggregates of one column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions import values as V

COLUMNS_SCHEMA = "ordinal int, column_name string, dtype string, is_numeric boolean"


@dataclass
class Dataset:
    spark: SparkSession
    by: list[str]
    columns: DataFrame
    rows: DataFrame
    # Or a function that reads them, called when they are first used; the same goes for vectors.
    _cells: DataFrame | Callable[[], DataFrame]
    _vectors: DataFrame | Callable[[], DataFrame]
    # Column list known while building the plan (single DataFrames); None for
    # uploads, whose columns are data.
    static: list[tuple[int, str, str, bool]] | None = None
    source: DataFrame | None = None
    extras: dict = field(default_factory=dict)

    @cached_property
    def cells(self) -> DataFrame:
        return self._cells() if callable(self._cells) else self._cells

    @cached_property
    def vectors(self) -> DataFrame:
        return self._vectors() if callable(self._vectors) else self._vectors

    @property
    def numeric_columns(self) -> DataFrame:
        return self.columns.filter("is_numeric").select(*self.by, "ordinal", "column_name")

    def small(self, df: DataFrame) -> DataFrame:
        """Mark a per-column table for broadcast when its size is bounded by the
        schema width (a single DataFrame).  For uploads such tables grow with
        the number of files, and adaptive execution picks the join by the
        measured size instead."""
        return F.broadcast(df) if self.static is not None else df

    @property
    def keys(self) -> list[str]:
        return [*self.by, "ordinal"]

    def memo(self, name: str, build, write: bool = True):
        """Build a result once per Dataset, so every operator that needs it
        shares one plan.  On an eager Dataset the result is also written once,
        unless ``write`` is False (cheap derivations of written results)."""
        if name not in self.extras:
            df = build()
            if write and self.extras.get("_materialize"):
                from tablescope.operators.stage import materialize

                df = materialize(df, name)
            self.extras[name] = df
        return self.extras[name]

    def eager(self) -> "Dataset":
        """Write each shared intermediate result once, when first needed.

        Use this when many operators run on one Dataset (findings, reports):
        every later operator reads the small written result instead of
        re-deriving it inside its own plan."""
        self.extras["_materialize"] = True
        return self

    def numeric_cells(self) -> DataFrame:
        """by, ordinal, x for every non-missing numeric cell.

        For a single DataFrame only its numeric columns are expanded, so the
        scan reads just those columns."""
        build = self.extras.get("numeric_long")
        if build is not None:
            return build()
        xl = F.col("xl") if "xl" in self.cells.columns else F.lit(None).cast("bigint")
        return self.cells.filter(F.col("x").isNotNull()).select(*self.by, "ordinal", "x", xl.alias("xl"))

    def cells_of(self, ordinals: DataFrame) -> DataFrame:
        """The cells of the columns listed in ``ordinals`` (by, ordinal), or their ``texts``."""
        cells = self.extras["texts"]() if "texts" in self.extras else self.cells
        return cells.join(self.small(ordinals.select(*self.keys)), self.keys, "left_semi")

    def target_cells(self, targets: DataFrame) -> DataFrame:
        """The cells of the outcome columns in ``targets`` (by, target_ordinal);
        of a single DataFrame only that column is read."""
        build = self.extras.get("target_long")
        if build is not None:
            return build()
        return self.cells_of(targets.filter(F.col("target_ordinal").isNotNull()).select(*self.by, F.col("target_ordinal").alias("ordinal")))

    def column_values(self, ordinal: int) -> DataFrame:
        """by, x: the non-missing values of one numeric column (reads only it)."""
        build = self.extras.get("column_long")
        if build is not None:
            return build(ordinal)
        return self.numeric_cells().filter(F.col("ordinal") == ordinal).select(*self.by, "x")


def _col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


SPREAD_MAX_BYTES = 1 << 30


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over the task slots, as it may be a single Parquet
    row group that one task would expand cell by cell.  Only inputs that Spark
    estimates at no more than ``SPREAD_MAX_BYTES`` move, so the shuffle stays
    small on any cluster; larger ones keep their splits.  Starts no job."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if size <= SPREAD_MAX_BYTES else df


def detect_target_name(names: list[str], target_names) -> int | None:
    """Ordinal of the outcome column: earliest entry of ``target_names`` that
    equals a lower-cased column name; the last such column wins."""
    lowered = [n.lower() for n in names]
    for want in target_names:
        hits = [i for i, n in enumerate(lowered) if n == want]
        if hits:
            return hits[-1]
    return None


def target_number(c: Column, dt: T.DataType) -> Column:
    """An outcome value as a number: numbers as they are, text by the plain-number rule."""
    if V.is_numeric_type(dt):
        return V.as_double(c, dt)
    if isinstance(dt, T.BooleanType):
        return c.cast("double")
    if isinstance(dt, T.StringType):
        return V.coerce_number(c)
    return F.lit(None).cast("double")


def from_table(df: DataFrame, name: str = "dataset", target: str | None = None, options=None) -> Dataset:
    """Wrap one DataFrame.  Columns are addressed by position, so names with
    dots, spaces, backticks or differing only in case are safe.

    ``target`` names the outcome column; by default it is detected by name.
    """
    from tablescope.options import DEFAULT

    options = options or DEFAULT
    spark = df.sparkSession
    fields = df.schema.fields
    by = ["dataset"]
    pos = spread(df.select(*[_col(f.name).alias(f"c{i}") for i, f in enumerate(fields)]))
    key = F.lit(name).alias("dataset")

    meta = [
        (i, f.name, V.type_name(f.dataType), V.is_numeric_type(f.dataType))
        for i, f in enumerate(fields)
    ]
    columns = spark.createDataFrame(meta, COLUMNS_SCHEMA).select(F.lit(name).alias("dataset"), "*")
    rows = df.agg(F.count(F.lit(1)).alias("n_rows")).select(key, "n_rows")

    def x_of(i, f):
        if V.is_numeric_type(f.dataType):
            return V.as_double(F.col(f"c{i}"), f.dataType)
        return F.lit(None).cast("double")

    def xl_of(i, f):
        if isinstance(f.dataType, V.INTEGRAL_TYPES):
            return F.col(f"c{i}").cast("bigint")
        return F.lit(None).cast("bigint")

    def key_of(i, f):
        c = F.col(f"c{i}")
        return F.when(~V.is_missing(c, f.dataType), V.distinct_key(c, f.dataType))

    structs = [
        F.struct(F.lit(i).alias("ordinal"), x_of(i, f).alias("x"), key_of(i, f).alias("key"))
        for i, f in enumerate(fields)
    ]
    names = [f.name for f in fields]
    if target is None:
        t_ord = detect_target_name(names, options.target_names)
    else:
        t_ord = names.index(target) if target in names else None
    t_expr = target_number(F.col(f"c{t_ord}"), fields[t_ord].dataType) if t_ord is not None else F.lit(None).cast("double")
    if structs:
        cells = pos.select(key, F.inline(F.array(*structs)))
        vectors = pos.select(key, F.array(*[x_of(i, f) for i, f in enumerate(fields)]).alias("v"), t_expr.alias("t"))
    else:
        cells = spark.createDataFrame([], "dataset string, ordinal int, x double, key string")
        vectors = spark.createDataFrame([], "dataset string, v array<double>, t double")
    ds = Dataset(spark, by, columns, rows, cells, vectors, static=meta, source=df)
    numeric = [(i, f) for i, f in enumerate(fields) if V.is_numeric_type(f.dataType)]

    def numeric_long():
        if not numeric:
            return spark.createDataFrame([], "dataset string, ordinal int, x double")
        st = [F.struct(F.lit(i).alias("ordinal"), x_of(i, f).alias("x"), xl_of(i, f).alias("xl")) for i, f in numeric]
        return pos.select(key, F.inline(F.array(*st))).filter(F.col("x").isNotNull())

    def typed_long():
        """Every non-missing cell in one of three columns, so that whole numbers and doubles need no text."""
        st = [F.struct(F.lit(i).alias("ordinal"), *V.typed_key(F.col(f"c{i}"), f.dataType)) for i, f in enumerate(fields)]
        return pos.select(key, F.inline(F.array(*st))).filter("whole is not null or number is not null or text is not null")

    def column_long(ordinal: int):
        f = fields[ordinal]
        return pos.select(key, x_of(ordinal, f).alias("x")).filter(F.col("x").isNotNull())

    def centred(all_values: bool):
        """``vectors`` less about the mean of each column: of whole numbers, exactly, or of all values."""
        means = pos.agg(F.count(F.lit(1)).alias("_rows"), *[F.avg(V.finite(x_of(i, f))).alias(f"m{i}") for i, f in numeric])
        shifted = [V.less(x_of(i, f), xl_of(i, f), F.col(f"m{i}"), all_values) if V.is_numeric_type(f.dataType) else x_of(i, f) for i, f in enumerate(fields)]
        return pos.join(F.broadcast(means)).select(key, F.array(*shifted).alias("v"), t_expr.alias("t"))

    def target_long():
        """The cells of the outcome column (none without one)."""
        own = structs[t_ord:t_ord + 1] if t_ord is not None else structs[:1]
        found = pos.select(key, F.inline(F.array(*own)))
        return found if t_ord is not None else found.limit(0)

    if structs:
        ds.extras["centred"] = centred
        ds.extras["typed_long"] = typed_long
        ds.extras["target_long"] = target_long
    ds.extras["numeric_long"] = numeric_long
    ds.extras["column_long"] = column_long
    ds.extras["static_target_ordinal"] = t_ord
    ds.extras["name"] = name
    t_rows = [] if t_ord is None else [(name, names[t_ord], t_ord, meta[t_ord][2])]
    ds.extras["targets"] = spark.createDataFrame(
        t_rows, "dataset string, target string, target_ordinal int, target_dtype string"
    )
    return ds
