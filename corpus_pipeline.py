"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and ``sf_dir`` is
the directory of the corpus tables. All stages except the last preserve the input columns, including extra ones. Empty
input produces empty output, and documents are never dropped because of a null in a column other than ``text``.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.llm import decontamination, language, packing, pii, simhash
from ledgermatch.llm.corpus import read_table
from ledgermatch.llm.tokens import read_tokenizer
from ledgermatch.sources import scratch
from ledgermatch.sources.folders import Location


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null or have no letters or dominant language. Duplicate rows are kept or dropped together."""
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs.filter(~language.is_held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. All texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps with the benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[email]``. No rows are dropped, and null texts stay null."""
    return pii.redact(docs, pii.default_span_model(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. A null or empty text counts as one token."""
    return packing.build_packing_layout(docs, read_tokenizer(packing.TOKENIZER))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet for the next stage to read.

    If ``output`` is set, checkpoints are kept there as ``<stage>.parquet``; ``pii.parquet`` holds the texts that were
    packed. Each checkpoint is moved to its final path only once complete, and stages with a checkpoint are skipped. An
    interrupted run therefore resumes where it stopped, and each corpus needs its own output directory.
    """
    output_dir = (
        Location(spark, str(output)).make_folder()
        if output
        else scratch.create_scoped_dir(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = output_dir / f"{name}.parquet"
        if not checkpoint.exists():
            staging_dir = output_dir.new_subfolder(f"draft-{name}")
            with scratch.scope(spark):
                stage(spark, docs, sf_dir).write.mode("append").parquet(
                    staging_dir.path
                )
            staging_dir.move_to(checkpoint)
        docs = spark.read.parquet(checkpoint.path)
    return docs
