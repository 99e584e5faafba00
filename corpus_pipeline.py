"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where sf_dir is the data directory, and processes the full
output of the previous stage. All stages but the last preserve the input columns, regardless of
their names. Every stage handles texts of any length without truncation and returns an empty result
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from tripframe.llm import queries
from tripframe.llm.jaccard_join import drop_near_duplicates
from tripframe.llm.mixing import round_robin_weights, plan_mix, repeat_rows
from tripframe.llm.packing import pack_sequences
from tripframe.llm.quality import fit_quality_model, score_quality
from tripframe.llm.rows import unwrap_rows, wrap_rows
from tripframe.llm.sanitising import SanitisationPolicy, sanitise
from tripframe.llm.spans import IDENTIFIER_KINDS, SECRET_KIND
from tripframe.llm.tokenizing import chunk_documents, read_tokenizer_json
from tripframe.scaling.workspace import new_scratch_folder
from tripframe.sources.folders import Folder
from tripframe.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. All rows are kept if there are no training labels.

    Null text is scored as an empty string, and the threshold is inclusive. The score depends only
    on the text, so duplicate rows and rows with nulls in other columns get no special treatment.
    """
    model = fit_quality_model(docs, queries.training_labels(spark, sf_dir))
    scored_df = score_quality(_select_with_row_struct(docs, "text"), model)
    return unwrap_rows(scored_df.where(col("score") >= queries.MIN_QUALITY))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the lowest doc_id in each cluster.

    Documents are clustered at 80% Jaccard similarity over five-word shingles. Duplicate rows are
    reduced to one. Null and blank texts never match, and rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers, secrets and the terms that reveal them, updating `n_chars` on masked rows.

    No rows are dropped. Rows without sensitive data, including null and empty texts, are returned
    unchanged, and duplicate rows are masked identically.
    """
    masked_row = col("row").withField("text", col("sanitised"))
    if "n_chars" in docs.columns:
        length = F.length("sanitised").cast(docs.schema["n_chars"].dataType)
        masked_row = masked_row.withField("n_chars", length)
    row = when(size("spans") > 0, masked_row).otherwise(col("row"))
    masked_df = sanitise(
        _select_with_row_struct(docs, "text"),
        SanitisationPolicy((*IDENTIFIER_KINDS, SECRET_KIND)),
    )
    return unwrap_rows(masked_df.select(row.alias("row")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each one zero to three times.

    Null is treated as a separate source and comes last in the round-robin order. Null and empty
    texts have no words but are sampled like any other document from their source. Rows with the
    same id and size are sampled together.
    """
    wrapped_df = _select_with_row_struct(docs, "doc_id", "text", "source")
    return unwrap_rows(
        repeat_rows(plan_mix(wrapped_df, round_robin_weights(queries.SOURCE_WEIGHTS)))
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with token `ids`, `length`, `pieces` and `doc_ids`.

    Each input row is tokenized once and terminated with token id 0, so a null or empty text yields
    only that token. Only rows longer than 2048 tokens are split. Duplicate rows are each packed,
    and null document ids are preserved.
    """
    sequences_df = pack_sequences(
        chunk_documents(docs, read_tokenizer_json(queries.TOKENIZER))
    )
    return sequences_df.withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is checkpointed as Parquet under `out_dir` (default: the cluster's shared
    directory) and read back for the next stage. The output is renamed to the stage name only once
    it is complete, and stages with existing output are skipped. An interrupted run therefore
    resumes from the same `out_dir`, and new input requires a new `out_dir`.
    """
    path = out_dir or new_scratch_folder(spark)
    folder, docs = Folder(spark, path), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folder.has(name):
            folder.make(
                name,
                lambda temp_name: stage(spark, docs, sf_dir).write.parquet(
                    f"{path}/{temp_name}"
                ),
            )
        docs = spark.read.parquet(f"{path}/{name}")
    return docs


def _select_with_row_struct(docs: DataFrame, *names: str) -> DataFrame:
    """Select the named columns plus the full row as a struct, so operators can't overwrite it."""
    return wrap_rows(docs, **{name: col(name) for name in names})
