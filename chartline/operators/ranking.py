"""Dense top-k ranking within groups without sorting whole groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_top_k(df: DataFrame, group: list, score: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose dense rank of ``score`` (descending) within ``group`` is <= k.

    Equal scores share a rank and ranks have no gaps, so ties can give more
    than ``k`` rows.  Only the distinct (group, score) values are ranked, in a
    window per group, and the ranks are joined back; a hot group therefore
    costs one row per distinct score instead of one row per member.
    """
    levels = df.select(*group, score).where(F.col(score).isNotNull()).distinct()
    w = Window.partitionBy(*group).orderBy(F.col(score).desc())
    ranked = levels.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= k)
    return df.join(ranked, on=[*group, score], how="inner")
