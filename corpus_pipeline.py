"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last keep
the ``documents`` schema. When run as a script, it writes the sequences' token ids to a new Parquet directory.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm.jaccard_join import drop_near_duplicates
from tallyweir.llm.language import filter_by_language_score, learn_profiles
from tallyweir.llm.mixing import mix_sources
from tallyweir.llm.packing import assemble_sequences, pack_documents, tokenizer_file
from tallyweir.llm.pii import redact_personal_data
from tallyweir.llm.queries import (
    END_OF_DOCUMENT,
    SOURCE_WEIGHTS,
    TOKENIZER,
    packing_layout,
    read_corpus_table,
)
from tallyweir.workspace import temporary_folder, temporary_tables, write_and_read

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles from the ``lang`` column and drop documents that match none of them."""
    return filter_by_language_score(docs, learn_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including repeats, into 2,048-token sequences. Return one row per document chunk."""
    return packing_layout(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def _run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[Stage]) -> DataFrame:
    """Run each stage, materialize its output in the shared directory, then drop its intermediate tables."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in stages:
        stage_dir = temporary_folder(spark, name)
        with temporary_tables():
            docs = write_and_read(stage(spark, docs, sf_dir), stage_dir)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return each document chunk's packed position."""
    return _run_stages(spark, sf_dir, STAGES)


def write_sequences(
    spark: SparkSession, sf_dir: str, output: str, pad_id: int = 0
) -> None:
    """Like ``run``, but carry the token ids through packing, and write one row per sequence to ``output``.

    See ``assemble_sequences`` for the schema. The directory must not exist yet. Intermediate tables are cleaned up.
    """
    with temporary_tables():
        chunks_df = pack_documents(
            _run_stages(spark, sf_dir, STAGES[:-1]),
            tokenizer_file(TOKENIZER),
            END_OF_DOCUMENT,
        )
        assemble_sequences(chunks_df, pad_id).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the token id that fills up a sequence"
    )
    args = parser.parse_args(argv)
    write_sequences(
        SparkSession.builder.getOrCreate(), args.data_dir, args.output, args.pad_id
    )


if __name__ == "__main__":
    main()
