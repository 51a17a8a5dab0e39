"""Reading the input tables.

Inputs are stored as one Parquet dataset per table under a common location.
Reads select only the declared columns the caller asks for, so Spark prunes
the rest at the scan, and predicates applied later are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsornet.schemas import DECLARED, conform


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, location: str, table: str, columns=None, required=None) -> DataFrame:
    """Read one input table with its declared schema.

    ``location`` is the folder holding ``<table>.parquet``; ``columns``
    restricts the read to some declared columns (all of them by default);
    ``required`` names the columns whose absence rejects the input (all
    selected columns by default).
    """
    if table not in DECLARED:
        raise KeyError(f"unknown input table {table!r}; known: {sorted(DECLARED)}")
    return conform(spark.read.parquet(table_path(location, table)), table, columns, required)


class Inputs:
    """The input tables of one run, read lazily and at most once each.

    ``Inputs(spark, location)`` reads from Parquet; ``Inputs.of(**frames)``
    wraps DataFrames that are already at hand (for example in tests). Frames
    given directly are conformed to the declared schema too.
    """

    def __init__(self, spark: SparkSession | None = None, location: str | None = None,
                 required: dict | None = None, **frames):
        self._spark = spark
        self._location = location
        self._required = required or {}
        self._frames: dict[str, DataFrame] = {}
        for name, df in frames.items():
            self._frames[name] = conform(df, name) if name in DECLARED else df

    @classmethod
    def of(cls, **frames) -> "Inputs":
        return cls(None, None, **frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._spark is None or self._location is None:
                raise KeyError(f"input {name!r} was not given")
            self._frames[name] = read_table(self._spark, self._location, name,
                                            required=self._required.get(name))
        return self._frames[name]

    def with_frames(self, **frames) -> "Inputs":
        """A copy of these inputs with some tables replaced."""
        out = Inputs(self._spark, self._location, self._required)
        out._frames = dict(self._frames)
        for name, df in frames.items():
            out._frames[name] = conform(df, name) if name in DECLARED else df
        return out


def load_inputs(spark: SparkSession, location: str, required: dict | None = None) -> Inputs:
    """All input tables under ``location``, read on first use.

    ``required`` maps a table to the columns a job cannot run without;
    tables it does not name must have every declared column.
    """
    return Inputs(spark, location, required)
