"""Named queries over a data directory with the Parquet tables `documents`, `labels`, `embeddings` and `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.llm.columns import utf8
from hireledger.llm.embedding_dedup import cluster_embeddings
from hireledger.llm.fingerprints import as_hex
from hireledger.llm.language_id import fit_language_model
from hireledger.llm.mixing import CorpusInventory, assign_cyclic_weights, mix_sources
from hireledger.llm.ngram_scoring import compute_backoff_scores
from hireledger.llm.packing import pack_documents
from hireledger.llm.sharding import assign_shards, line_bytes
from hireledger.llm.simhash_dedup import cluster_by_simhash
from hireledger.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from hireledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at a cosine similarity of at least 0.98."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's stupid-backoff score from the trigram counts of all other documents."""
    return compute_backoff_scores(
        read_corpus_table(spark, data_dir, "documents"), order=3, backoff=0.4
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents in id order to 16 shards of nearly equal byte size, with a checksum of each text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    sharded = assign_shards(documents, 16, ["doc_id"], line_bytes("text"))
    metadata_cols = (
        line_bytes("text").alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    return sharded.select(
        "doc_id",
        *metadata_cols,
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of one of five folds (`held_out`) from training.

    `predicted` thresholds the score at 0.5, and `flagged` uses the `threshold` for the document's language.
    """
    is_held_out = _assign_fold(5) == 0
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    flagged = F.col("toxic").alias("flagged")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        flagged,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule from `URL_RULES`."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a corpus-sized mix, with at most three epochs per source."""
    inventory = CorpusInventory.of(read_corpus_table(spark, data_dir, "documents"))
    return mix_sources(
        inventory, assign_cyclic_weights(inventory, SOURCE_WEIGHTS), max_epochs=3
    ).usage()


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer,
        window=2_048,
        end_id=1,
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of the token ids to each piece from `pack_documents`."""
    metadata_cols = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.select(*metadata_cols, "source", "copy", "ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of three folds (`held_out`) from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = fit_language_model(documents.filter(~is_held_out))
    predictions = documents.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.predict("text").alias("prediction"),
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by SimHash of three-word shingles, with a maximum Hamming distance of 2."""
    clusters = cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.withColumn("fingerprint", as_hex("fingerprint"))


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing `doc_id`. Null ids get fold -1, which is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(-1))
