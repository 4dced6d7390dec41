"""Jobs that run each operator on a full table with production settings, given a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    byte_bpe,
    embedding_dedup,
    html_extraction,
    line_dedup,
    mixing,
    secret_scan,
    simhash,
    top_k,
    toxicity,
    url_filter,
)
from tickloom.llm.starters.findings import generate_labelled_findings
from tickloom.llm.starters.pages import generate_labelled_pages
from tickloom.llm.starters.urls import generate_labelled_urls
from tickloom.llm.tables import is_held_out, read_table, read_training_labels
from tickloom.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
MIX_CONFIG = mixing.MixConfig(mixing.cyclic_weights(5, 2, 1), volume=1.0, max_copies=3)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def load_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return byte_bpe.read_vocabulary(os.path.join(directory, VOCABULARY_FILE))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, reporting the matching rule or else the model score."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(
        pages, url_filter.train_url_model(generate_labelled_urls(spark)), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end spans, with counts and a checksum of the base findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return secret_scan.scan_secrets(
        docs, secret_scan.train(generate_labelled_findings(spark))
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(format_spans(filter_findings(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those whose labels were held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(
        docs, toxicity.train(docs, read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("hits").alias("n_hits"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the data mix, cycling source weights through 5, 2 and 1."""
    allocated = mixing.allocate_copies(
        read_table(spark, data_dir, "documents"), MIX_CONFIG
    )
    allocated_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", allocated_words, "copies"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of the token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize_with_checksums(docs, load_vocabulary()).drop("token_ids")


def tokenize_with_checksums(
    docs: DataFrame, vocabulary: byte_bpe.Vocabulary
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, checksums of its token ids and decoded bytes, and ``token_ids``."""
    encoded = byte_bpe.encode(docs, vocabulary, with_checksums=True)
    n_tokens = F.size("token_ids").cast("bigint")
    return encoded.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 matches for every 100th vector, excluding itself, after quantising to 10-bit precision."""
    vectors = top_k.quantise(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k.search(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_copy_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors into connected components at cosine similarity >= 0.95, keeping the first of each group."""
    return embedding_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines in the corpus, and report the dropped line numbers."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_duplicate_lines(docs, report="dropped_lines")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    texts = html_extraction.extract_content(
        pages, html_extraction.train(generate_labelled_pages(spark))
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
