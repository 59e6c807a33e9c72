"""Queries that run the operators with production settings on the tables in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each stored
as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.chat_format import (
    format_threads,
    extract_masked_texts,
    parse_turns,
)
from estate_analytics.llm.lm_scoring import cross_entropy_difference
from estate_analytics.llm.merkle import proof_digest, verify_documents, write_manifest
from estate_analytics.llm.near_duplicates import near_duplicate_classes
from estate_analytics.llm.neighbours import build_index, nearest_neighbours
from estate_analytics.llm.packing import chunk_documents, place_pieces
from estate_analytics.llm.quality import STATISTICS, assess_quality
from estate_analytics.llm.sentence_pieces import encode_documents
from estate_analytics.llm.spelling import group_variants, extract_letter_runs
from estate_analytics.llm.token_counts import apply_edits, count_tokens
from estate_analytics.llm.token_files import (
    read_token_files,
    with_checksums,
    write_token_files,
)
from estate_analytics.llm.tokenizer import tokenizer_path
from estate_analytics.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from estate_analytics.llm.warc import REVISIT, resolve_revisits, read_warc, write_warc
from estate_analytics.operators.joins import broadcast_if_few_rows
from estate_analytics.sources.scratch import checkpointed, make_temp_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate toxicity scores."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_corpus_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, corpus_dir, "labels").where(~is_held_out())
    return fit_toxicity_model(read_corpus_table(spark, corpus_dir, "documents"), labels)


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents, append end token 0, and split them into pieces that fit a sequence."""
    return chunk_documents(
        documents, tokenizer_path(WORD_TOKENIZER), capacity=SEQUENCE_TOKENS, end_id=0
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    scores = score_toxicity(documents, fit_corpus_toxicity_model(spark, corpus_dir))
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's main rule statistics, quality filter result and anomaly score."""
    tables = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return assess_quality(*tables).select(
        "doc_id", *STATISTICS[:5], "base_failed", "kept", "anomaly"
    )


def duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, corpus_dir, "documents"))


def piece_encodings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    encoded = encode_documents(
        read_corpus_table(spark, corpus_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def similar_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ID is divisible by 50."""
    embeddings = read_corpus_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id % 50 = 0"), k=5
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and loss-masked text.

    The input has one row per turn. Rows with a null ``conv_id`` are dropped.
    """
    parsed = format_threads(conversations).select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_masked_texts(F.col("formatted"), F.col("loss_mask")), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def stored_token_trees(
    spark: SparkSession, corpus_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write each text with its token count and segment tree to Parquet, and read the table back.

    ``target`` defaults to a new path in the session's shared temporary directory.
    """
    documents = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "text"
    )
    trees = count_tokens(documents, tokenizer_path(BYTE_TOKENIZER))
    path = target or make_temp_path(spark, "token-trees")
    trees.write.parquet(path, compression="zstd")
    return spark.read.schema(trees.schema).parquet(path)


def edited_token_counts(trees: DataFrame) -> DataFrame:
    """Apply ``edits`` to ``stored_token_trees`` rows; report old and new counts and encoding work."""
    return apply_edits(trees, tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        F.col("previous_tokens").alias("n_tokens"),
        F.col("n_tokens").alias("n_tokens_edited"),
        F.crc32("text").alias("edited_text_crc32"),
        "encoded_chars",
    )


def domain_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled good as the target domain."""
    labels = read_corpus_table(spark, corpus_dir, "labels").where("quality = 1")
    good_ids = broadcast_if_few_rows(
        labels.select("doc_id", F.lit(True).alias("good")).distinct()
    )
    documents = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "text"
    )
    return cross_entropy_difference(
        documents.join(good_ids, "doc_id", "left"), F.col("good")
    )


def stored_token_digests(
    spark: SparkSession, corpus_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write each document's token IDs, with end token 1, to ORC and read them back with checksums.

    ``target`` defaults to a new path in the session's shared temporary directory.
    """
    documents = read_corpus_table(spark, corpus_dir, "documents")
    path = target or make_temp_path(spark, "tokens")
    write_token_files(documents, path, tokenizer_path(WORD_TOKENIZER), end_id=1)
    return with_checksums(read_token_files(spark, path))


def packing_layout(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token IDs."""
    pieces = build_training_pieces(read_corpus_table(spark, corpus_dir, "documents"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(digests, capacity=SEQUENCE_TOKENS)


def archived_page_digests(
    spark: SparkSession, corpus_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and return the size and digest of each resolved payload.

    For revisit records, ``refers_to`` is the page whose record stores the payload. ``target``
    defaults to a new path in the session's shared temporary directory.
    """
    path = target or make_temp_path(spark, "warc")
    write_warc(read_corpus_table(spark, corpus_dir, "pages"), path)
    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
        "holder": F.col("page_id"),
    }
    records = checkpointed(
        read_warc(spark, path).withColumns(payload_columns).drop("payload", "url")
    )
    refers_to = F.when(F.col("record_type") == REVISIT, F.col("holder")).alias(
        "refers_to"
    )
    return resolve_revisits(records, records, *payload_columns).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        "record_id",
    )


def spelling_variants(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each long, repeated word in the documents to its canonical spelling."""
    return group_variants(
        extract_letter_runs(read_corpus_table(spark, corpus_dir, "documents"))
    )


def manifest_checks(
    documents: DataFrame, copies: DataFrame, *, target: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of ``documents``, verify ``copies`` against it, and hash the proofs.

    ``target`` defaults to a new path in the session's shared temporary directory.
    """
    manifest = write_manifest(
        documents, target or make_temp_path(documents.sparkSession, "manifest")
    )
    proof_hash = proof_digest(F.col("proof")).alias("proof_sha256")
    return verify_documents(copies, manifest).select(
        "doc_id", "leaf", "subroot", "root", proof_hash, "folded_root", "verified"
    )
