"""Pipeline that turns raw documents into token files for a training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Its output is written to Parquet and read back as the next stage's ``docs``, so losing
an executor recomputes at most one stage. Every stage but the last returns unmodified input rows,
including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm import plans
from rowtide.llm.decontaminate import drop_contaminated
from rowtide.llm.language import drop_unidentified, train_language_model
from rowtide.llm.near_duplicates import drop_near_duplicates
from rowtide.scratch import materialize, replace_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents it cannot identify.

    Also drops texts that are null, empty or contain no letters. Unlabelled documents are classified
    like any other; if there are no labels, all documents with letters are kept. Ids are ignored.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Null ids sort last. Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table anywhere in their text.

    Each row is checked independently, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, plans.read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source's word share matches its weight.

    Repeated documents keep their id. Texts with no words are dropped, and a null source is treated
    as its own source.
    """
    return plans.training_mix(docs).documents()


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write token ids for every row, including duplicates, and return checksums of the output.

    Writes to the new directory ``target``, or by default to a session-scoped scratch directory. A
    null text is stored as just the end token, and null document ids sort first.
    """
    return plans.token_checksums(plans.store_tokens(docs, target))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and write token files to ``target``.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each stored document.
    """
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    docs = materialize(first_stage(spark, plans.read(spark, sf_dir), sf_dir), "corpus")
    for stage in middle_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir), "corpus")
    return replace_materialized(docs, last_stage(spark, docs, sf_dir, target), "corpus")
