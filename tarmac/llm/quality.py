"""Quality filter: the chance that a text is worth training on, learned from labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.linear import Ftrl, HashedText, fit, held_out, labelled_sample, with_score

KEEP_FROM = 0.3


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> HashedText:
    """Learn ``labels.quality`` (1 good, 0 bad) from the words of at most about ``max_rows`` texts.

    Labels of the test fold and null labels are not used; repeated rows count again.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows)
    return fit(sample, HashedText(scale=50.0), Ftrl(l1=0.1))


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3).

    Every row is scored on its whole text; null and empty texts get the model's
    base rate. Columns of these names are replaced, all others pass through.
    """
    scored = with_score(docs, fit_quality(docs, labels, max_rows))
    return (scored.withColumn("held_out", held_out(F.col("doc_id")))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The rows of ``docs`` predicted good, with their own columns."""
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "text")  # so that no column of a caller is touched
    return with_score(whole, fit_quality(docs, labels, max_rows)).where(F.col("score") >= KEEP_FROM).select("row.*")
