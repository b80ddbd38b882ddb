"""From raw documents to token ids: the corpus operators one after the other.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame``. All but
the last return the columns of ``documents``. :func:`run` writes what a stage
returns to the shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm import byte_pairs, mixing, near_duplicates, surrogates, toxicity
from keyledger.llm.inputs import free_name, read_table, stored, tokenizer_path
from keyledger.session import new_run_dir

TOXIC_AT = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold.

    Null and empty texts have no toxic terms and stay, as do all copies of a
    row; an empty table stays empty.
    """
    model = toxicity.train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.keep_below(docs, model, TOXIC_AT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, by 5-word shingles and a similarity of 0.8.

    The smallest ``doc_id`` of a group stays. Rows are told apart by a number
    of their own, as ids may repeat or be missing.
    """
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), f"{new_run_dir(spark, 'numbered')}/documents")
    groups = near_duplicates.near_duplicates(numbered, id_col=row, size=5, percent=80).select(row, "component_id")
    groups = stored(groups.join(numbered.select(row, "doc_id"), row), f"{new_run_dir(spark, 'groups')}/rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row))[row]
    stays = groups.groupBy("component_id").agg(first.alias(row)).select(row)
    return numbered.join(groups.select(row).join(stays, row, "left_anti"), row, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates for the personal data in their texts, drawn with the session's secret key.

    Null and empty texts and repeated rows stay; an empty table stays empty.
    """
    return surrogates.replace_personal_data(docs, surrogates.surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the target weights of languages and sources, each as often as the mixture reads it.

    Null languages and sources count as ones of their own. Null and empty texts
    have no tokens and stay; an empty table stays empty.
    """
    times = free_name(docs, "times")
    mixed = mixing.mix(docs, mixing.corpus_levels(), {"lang": mixing.LANGUAGE_WEIGHTS}, epochs_col=times)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col(times)))
    return mixed.withColumn(times, copies).drop(times)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, one row for each; null texts count as empty."""
    return byte_pairs.encode_texts(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
