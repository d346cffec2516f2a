"""Wide projections and aggregations as one SQL statement.

Building a 240-column projection column by column costs one JVM round trip
per column; a single parameterised ``spark.sql`` call over the DataFrame
builds the same plan in one go.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def select_sql(df: DataFrame, exprs: Sequence[str], tail: str = "") -> DataFrame:
    """``SELECT exprs FROM df [tail]`` (``tail`` may hold WHERE / GROUP BY / HAVING)."""
    text = ", ".join(exprs).replace("{", "{{").replace("}", "}}")
    tail = tail.replace("{", "{{").replace("}", "}}")
    return df.sparkSession.sql(f"SELECT {text} FROM {{src}} {tail}", src=df)
