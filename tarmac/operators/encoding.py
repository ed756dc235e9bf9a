"""Airport encoders: frequency indexes and one-hot vectors.

Origins and destinations are numbered separately by how often they occur,
most frequent first, ties by code in ascending binary order. The counting is
one distributed aggregation (partial counts per task, then one small row per
airport); only the ordered list of distinct codes reaches Spark's driver, which
is bounded by the number of airports, not by the flights. The lists become a
stock ``StringIndexerModel`` and ``OneHotEncoderModel`` pair, so the fitted
encoder is a plain ``PipelineModel`` that can be saved and applied to any
other table, such as new departures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Encoded roles: name, code column, index column, vector column.
ROLES = (
    ("origin", "Origin", "OriginIndex", "OriginVec"),
    ("dest", "Dest", "DestIndex", "DestVec"),
)


def category_counts(df: DataFrame) -> DataFrame:
    """(role, code, flights, category_index) over the rows of ``df``.

    Indexes run from 0 per role by flights descending, ties by code
    ascending; null codes are not counted.
    """
    pairs = F.array(*[F.struct(F.lit(role).alias("role"), F.col(col).alias("code"))
                      for role, col, _, _ in ROLES])
    counts = (df.select(F.inline(pairs))
              .filter(F.col("code").isNotNull())
              .groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights")))
    order = Window.partitionBy("role").orderBy(F.col("flights").desc(), F.col("code").asc())
    return counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))


class EmptyVector(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a zero-slot vector column: the one-hot vector of a role with a
    single category, which keeps no slot once the last one is dropped."""

    def __init__(self, outputCol: str = "vector") -> None:
        super().__init__()
        self._set(outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.array().cast("array<double>")))


@dataclass
class AirportEncoder:
    """A fitted airport encoder and the codes behind its slots.

    ``unseen='error'`` gives n − 1 slots per role with the last code all
    zeros, for the training table. ``unseen='keep'`` gives n slots, one per
    known code; unknown and null codes get index n and an all-zero vector.
    """

    model: PipelineModel
    labels: dict[str, list[str]]
    unseen: str

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)

    def slot_codes(self, role: str) -> list[str]:
        """Codes in slot order of the role's vector."""
        codes = self.labels[role]
        return codes if self.unseen == "keep" else codes[:-1]

    def scoring_stages(self) -> list[Transformer]:
        """The encoder for tables with codes it has not seen; these get all-zero vectors.

        With n - 1 slots such a code takes the index of the last one, which has no slot.
        """
        if self.unseen == "keep":
            return list(self.model.stages)
        indexers = [s.copy({s.handleInvalid: "keep"}) for s in self.model.stages[:len(ROLES)]]
        capped = ", ".join(f"least({idx}, {max(0, len(self.labels[role]) - 1)}D) AS {idx}" for role, _, idx, _ in ROLES)
        cap = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(idx for _, _, idx, _ in ROLES)}), {capped} FROM __THIS__")
        return [*indexers, cap, *self.model.stages[len(ROLES):]]

    def save(self, path: str) -> None:
        """Save the encoder for use on other tables at ``path``, which must not exist yet."""
        PipelineModel(stages=self.scoring_stages()).write().save(path)


def encoder_from_counts(counts: DataFrame, unseen: str = "error") -> AirportEncoder:
    """Build the encoder from a ``category_counts`` table, whatever its size."""
    rows = (counts.select("role", "code", "category_index")
            .orderBy("role", "category_index").collect())
    labels = {role: [] for role, _, _, _ in ROLES}
    for r in rows:
        labels[r["role"]].append(r["code"])
    invalid = "keep" if unseen == "keep" else "error"
    indexers = [StringIndexerModel.from_labels(labels[role], inputCol=col, outputCol=idx,
                                               handleInvalid=invalid)
                for role, col, idx, _ in ROLES]
    # The indexers' output metadata carries the category counts, so fitting
    # the one-hot stage reads no rows. A role with one category and no slot
    # for unknown codes gets an empty vector instead.
    single = [(idx, vec) for role, _, idx, vec in ROLES
              if unseen != "keep" and len(labels[role]) <= 1]
    encoded = [(idx, vec) for _, _, idx, vec in ROLES if (idx, vec) not in single]
    probe = counts.sparkSession.createDataFrame([], "Origin string, Dest string")
    indexed = PipelineModel(stages=indexers).transform(probe)
    stages = list(indexers)
    if encoded:
        stages.append(OneHotEncoder(
            inputCols=[i for i, _ in encoded], outputCols=[v for _, v in encoded],
            dropLast=True, handleInvalid="error",
        ).fit(indexed))
    stages.extend(EmptyVector(outputCol=v) for _, v in single)
    return AirportEncoder(PipelineModel(stages=stages), labels, unseen)


def fit_airport_encoder(df: DataFrame, unseen: str = "error") -> AirportEncoder:
    """Fit the airport encoder on the rows of ``df``."""
    return encoder_from_counts(category_counts(df), unseen)


def vectors_as_arrays(df: DataFrame, cols: tuple[str, ...] = ("OriginVec", "DestVec")) -> DataFrame:
    """Replace vector columns by ``array<double>`` columns."""
    return df.withColumns({c: vector_to_array(c) for c in cols if c in df.columns})
