"""Writing results: JSON Lines, and tables in folders of their own that never overwrite anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def json_line(df: DataFrame, columns: list[str] | None = None):
    """JSON object text of each row, every column a key, nulls written as null."""
    cols = columns or df.columns
    return F.to_json(F.struct(*cols), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def write_json_lines(df: DataFrame, path: str, line_col: str = "line") -> str:
    """Write the ``line_col`` column as text files, keeping the row order."""
    df.select(line_col).write.mode("errorifexists").text(path)
    return path


def write_tables(run: str, kind: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write tables into the fresh folder ``run``; returns their folders by ``kind/name``."""
    paths = {f"{kind}/{name}": f"{run}/{kind}/{name}" for name in tables}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(paths[f"{kind}/{name}"])
    return paths


def read_output(spark: SparkSession, paths: dict[str, str], name: str) -> DataFrame:
    return spark.read.parquet(paths[f"outputs/{name}"])
