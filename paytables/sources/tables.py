"""Readers for the payment tables, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytables.contracts import CONTRACTS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a folder of Parquet tables by bare name.

    The contract's schema is applied, so column types never depend on what
    the files happen to carry, and Catalyst prunes columns and pushes filters
    into the scan.
    """
    contract = CONTRACTS.get(name)
    reader = spark.read
    if contract is not None:
        reader = reader.schema(contract.schema)
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a stream of files.

    A table may be a single Parquet file or a folder of them.  A file stream
    source needs a folder, so a single file is read as its folder filtered to
    that file name; new files landing in a folder arrive as new micro-batches.
    """
    contract = CONTRACTS[name]
    path = table_path(root, name)
    files = spark.read.schema(contract.schema).parquet(path).inputFiles()
    reader = spark.readStream.schema(contract.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single:
        folder = path.rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def adopt_tables(store, root: str, *names: str) -> None:
    """Point a table store at raw tables of a folder, without copying them."""
    for name in names:
        store.adopt(name, table_path(root, name), CONTRACTS[name].schema)
