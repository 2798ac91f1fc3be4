"""Build packed training sequences from raw documents: filter by language and toxicity, deduplicate, mix and pack.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the `documents`
and `labels` Parquet tables. All stages except the last preserve their input columns, regardless of name.
Empty input produces empty output at every stage, and long texts are never truncated.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hireledger.llm.language_id import fit_language_model, filter_by_language
from hireledger.llm.mixing import CorpusInventory, assign_cyclic_weights, mix_sources
from hireledger.llm.packing import assemble_sequences, pack_documents
from hireledger.llm.queries import SOURCE_WEIGHTS, read_corpus_table, with_checksums
from hireledger.llm.simhash_dedup import drop_simhash_duplicates
from hireledger.llm.toxicity import drop_toxic
from hireledger.session import build_session
from hireledger.storage.scratch import stage_result


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as being in one of the corpus languages.

    Drops texts that are null, empty, contain no letters, or are in a script none of those languages uses. Rows
    with a null `lang` are excluded from training but still classified. Duplicate rows get the same result.
    """
    return filter_by_language(docs, fit_language_model(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null texts are scored as empty, rows with a null id or language are scored normally, and duplicate rows
    get the same result. If there are no toxic labels to train on, all documents are kept.
    """
    return drop_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group.

    Exact duplicates share a group. All null and blank texts form a single group.
    """
    return drop_simhash_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents, for at most three epochs, to match the target source weights.

    A null source is treated as its own source, and texts with no words are dropped. Duplicate rows and rows
    with a null id each count as a separate document.
    """
    inventory = CorpusInventory.of(docs)
    return mix_sources(
        inventory, assign_cyclic_weights(inventory, SOURCE_WEIGHTS), max_epochs=3
    ).whole_documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that each preserve the source proportions.

    Null texts are treated as empty and a null source as its own source. `copy` numbers a document's repeats.
    """
    return with_checksums(pack_documents(docs, window=2_048, end_id=1))


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("simhash_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(partial(stage_fn, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the sequences, one per row of Parquet"
    )
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session("corpus pipeline"), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
