"""Score text quality with gradient-boosted trees trained on text statistics.

The model is fitted on a bounded sample of labelled documents. Scoring is a single pass with no
shuffle and uses only the text column.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from tripframe.llm.batches import as_matrix, limit_batch_bytes
from tripframe.llm.boosted_trees import BoostingParams, Forest, fit_forest
from tripframe.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tripframe.scaling.joins import merge_join


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Forest:
    """Fit a quality classifier on a seeded sample of at most `max_examples` labelled documents.

    `labels` holds the id and a binary label (0 or 1). Other values, nulls and labels without a
    matching document are ignored. If an id is duplicated, its labels are averaged and only one of
    its texts is used. The model does not depend on partitioning. With no training examples it
    scores every text 0.5.
    """
    limit_batch_bytes(documents.sparkSession)
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    label = col(label_column).cast("double")
    labels_by_id = labels.where(label.isin(0, 1)).groupBy(col(id_column).alias("id"))
    sample = (
        merge_join(
            labels_by_id.agg(avg(label).alias("label")),
            texts.select("id").distinct(),
            ["id"],
        )
        .orderBy(xxhash64(lit(boosting.seed), "id"), "id")
        .limit(max_examples)
    )
    statistics = arrow_udf(_text_statistics_array, "array<float>")("text")
    examples = (
        texts.join(broadcast(sample), "id")
        .select("id", "label", statistics.alias("statistics"))
        .groupBy("id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("id")
    )
    features = as_matrix(examples["statistics"], len(STATISTIC_NAMES))
    return fit_forest(features, examples["label"].to_numpy(), boosting)


def score_quality(
    documents: DataFrame, model: Forest, *, text_column: str = "text"
) -> DataFrame:
    """Add a `score` column with the predicted probability that the full text has label 1.

    Null text is scored as an empty string. Duplicate rows are preserved, and an existing `score`
    column is overwritten.
    """

    def predict_scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_text_statistics(texts)))

    limit_batch_bytes(documents.sparkSession)
    return documents.withColumn(
        "score", arrow_udf(predict_scores, "double")(text_column)
    )


def _text_statistics_array(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTIC_NAMES)
    return pa.ListArray.from_arrays(offsets, compute_text_statistics(texts).ravel())
