"""Jobs that run the corpus operators with production settings on full tables in a corpus directory.

The directory contains these tables as ``<name>.parquet``: ``documents`` (doc_id, text), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
embedding, label). Jobs return checksums instead of large outputs so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from claimloom.llm.core.documents import text_bytes
from claimloom.llm.decontamination import find_contamination
from claimloom.llm.embedding_dedup import dedup_embeddings
from claimloom.llm.license_texts import FAMILY_NAMES
from claimloom.llm.licenses import scan_licenses
from claimloom.llm.line_dedup import dedup_lines
from claimloom.llm.packing import pack_documents
from claimloom.llm.simhash import simhash_groups
from claimloom.llm.substring_dedup import remove_repeats
from claimloom.llm.token_store import TokenStore, document_keys, write_token_store
from claimloom.llm.toxicity import ToxicityModel, toxicity, train_toxicity_model
from claimloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from claimloom.sources.files import join_path, get_folder_size
from claimloom.sources.scratch import make_scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SIMHASH_SETTINGS = {"shingle": 4, "max_distance": 4}

_MIN_TASK_BYTES = 1 << 20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if it has too few partitions to use all cores."""
    path = join_path(data_dir, f"{name}.parquet")
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions >= parallelism:
        return df
    target_partitions = min(
        parallelism, get_folder_size(spark, path) // _MIN_TASK_BYTES
    )
    return (
        df.repartition(target_partitions) if num_partitions < target_partitions else df
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model fit on rule-labelled pages."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(apply_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(_load_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and the closest item."""
    benchmark = load_table(spark, data_dir, "benchmark")
    return find_contamination(_load_texts(spark, data_dir), benchmark).drop(
        "text", "excerpt_id"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, and read each one back through its index."""
    docs = _load_texts(spark, data_dir)
    store_dir = out_dir or make_scratch_path(spark, "tokens")
    store = write_token_store(docs, store_dir, "byte_bpe_50k.json", end_id=2)
    tokens = TokenStore.open(store.folder).fetch(document_keys(docs))
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and return per-document statistics."""
    n_bytes = octet_length(text_bytes()).cast("long")
    return remove_repeats(_load_texts(spark, data_dir), min_bytes=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels, holding out the rest for evaluation."""
    train_labels = load_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(_load_texts(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out set."""
    score = toxicity(fit_toxicity_model(spark, data_dir))
    return (
        _load_texts(spark, data_dir)
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and a summary of its license family name matches."""

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    families = [template.name for template in FAMILY_NAMES]
    return (
        scan_licenses(_load_texts(spark, data_dir))
        .withColumn(
            "base", F.filter("licenses", lambda match: match["name"].isin(families))
        )
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.first_word").alias("first_word"),
            array_max("base.first_word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("licenses").alias("labels"),
            coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
        )
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label at a cosine similarity of 0.98 or more."""
    return dedup_embeddings(
        load_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_for_training(_load_texts(spark, data_dir)).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and add a checksum of each piece's token ids."""
    pieces = pack_documents(docs, "word_bpe_49k.json", end_id=1, capacity=2048)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within a Hamming distance of four."""
    components = simhash_groups(_load_texts(spark, data_dir), **SIMHASH_SETTINGS)
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return expr("crc32(binary(string(doc_id))) % 5 <=> 0")
