"""Pipeline that turns raw documents into token shards in training order.

Each stage takes the session, the output of the previous stage, and the directory of the corpus tables. All but the
last return rows of ``documents`` and pass extra columns through unchanged, regardless of their names. Every stage
processes texts without truncation, treats null text as empty, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from deadhead.llm.decontamination import drop_leaks
from deadhead.llm.documents import read_table
from deadhead.llm.quality import filter_by_quality
from deadhead.llm.queries import find_benchmark_leaks, build_training_mix
from deadhead.llm.simhash import drop_near_duplicates
from deadhead.llm.storage import prepare_output_folder
from deadhead.llm.token_shards import write_token_shards
from deadhead.llm.tokenizer import Vocabulary
from deadhead.sources.editions import Edition
from deadhead.sources.manifest import list_files
from deadhead.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null or empty text.

    Texts with no language are checked against the major languages. Duplicate rows are all kept or all dropped.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near duplicates.

    Null ids sort first, identical rows collapse to one, and all texts without words form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain all or part of an item from the ``benchmark`` table.

    Texts without words never match. Rows that share an id, including null, are each checked on their own text.
    """
    return drop_leaks(docs, find_benchmark_leaks(docs, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix, preserving its id.

    Null is treated as a separate source, duplicate rows each count, and texts without words have zero weight.
    """
    return build_training_mix(docs).documents()


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards to ``output`` (default: a new shared directory) and return one row per sequence.

    Empty text produces only the end token, ids may be null, and duplicate rows are all written.
    """
    return write_token_shards(
        docs, output or new_scratch_path(spark, "token-shards"), Vocabulary.from_file()
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("mix_sources", mix),
    ("token_shards", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run `STAGES` on the ``documents`` table, passing results between stages through shared Parquet files.

    Returns the manifest of the shards in ``output``, which is empty if no documents remain. Fails fast if the
    vocabulary is invalid or the output is already committed. Each completed stage is checkpointed to
    ``<output>/stages``, so an interrupted run resumes from the last checkpoint unless the input files have changed.
    """
    output = output or new_scratch_path(spark, "token-shards")
    Vocabulary.from_file().load()
    prepare_output_folder(spark, output)
    tables = {
        name: read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    }
    checkpoint = Edition.open(spark, f"{output}/stages")
    input_files = list_files(tables)
    finished = (
        checkpoint.notes["finished"]
        if checkpoint.notes.get("input") == input_files
        else []
    )
    docs, (*transform_stages, (_, write_shards)) = tables["documents"], STAGES
    for name, transform in transform_stages:
        if name not in finished:
            finished = [*finished, name]
            with checkpoint.revise() as draft:
                draft.write(name, transform(spark, docs, sf_dir))
                draft.note(input=input_files, finished=finished)
            checkpoint = draft.edition
        docs = checkpoint.read(name)
    return write_shards(spark, docs, sf_dir, output)
