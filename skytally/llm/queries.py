"""Predefined corpus queries, each taking a SparkSession and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding, label), ``pages`` (page_id, url, html) and ``benchmark`` (text). Queries that
can be expressed in plain SQL also have a DuckDB reference implementation for the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import (
    embeddings,
    exact_dedup,
    extraction,
    mixing,
    packing,
    passages,
    pii,
    resampling,
    simhash,
    token_files,
    tokens,
    toxicity,
    warc,
)
from skytally.llm.frames import settled
from skytally.llm.pii_labelers import BASE_KINDS
from skytally.llm.subwords import Classifier
from skytally.storage.scratch import create_scratch_folder

SIMHASH = simhash.SimHash(shingle_words=3, max_distance=3)
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
WINDOW = 4096

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), typed AS (
    SELECT *, payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS revisits FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_id, NULL) AS refers_to
FROM typed
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC files, with duplicate payloads as revisit records, and read them back."""
    archives = warc.write_warc(
        read_corpus(spark, folder, "pages"), create_scratch_folder(spark, "warc")
    )
    revisit_headers = ("warc-type", "warc-record-id", "warc-refers-to")
    records = settled(
        warc.read_warc(archives).select(
            "damage",
            F.map_filter("headers", lambda name, _: name.isin(*revisit_headers)).alias(
                "headers"
            ),
            F.col("headers")[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("size"),
            F.sha2("payload", 256).alias("digest"),
        )
    )
    if corrupt_record := records.filter("damage IS NOT NULL").first():
        raise OSError(f"a new archive reads back damaged: {corrupt_record.damage}")
    return warc.resolve_revisits(records, ["page_id", "size", "digest"]).selectExpr(
        "page_id",
        "coalesce(original.size, size) AS payload_bytes",
        "coalesce(original.digest, digest) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "original.page_id AS refers_to",
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    return embeddings.find_near_duplicates(
        read_corpus(spark, folder, "embeddings"), min_cosine=0.93
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes from each document.

    Also counts the words in duplicate passages of over 50 words, many of which are under 400 bytes.
    """
    docs = read_corpus(spark, folder)
    cleaned = passages.remove_repeated_passages(docs, min_length=400, report_words=51)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token training sequences."""
    return build_packing_layout(read_corpus(spark, folder))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    tokenizer_path = tokens.resolve_tokenizer_path(VOCABULARY)
    pieces = tokens.tokenize_into_pieces(
        docs, tokenizer_path, END_ID, WINDOW, by_words=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"), WINDOW
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a reweighted corpus of the same size."""
    weight_fn = mixing.cyclic_weights(SOURCE_WEIGHTS)
    report = mixing.build_mix_report(
        read_corpus(spark, folder), weight_fn, [1.0], MAX_EPOCHS
    )
    return report.select("doc_id", "size", "source_size", "target", "taken", "copies")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate cluster (Hamming distance <= 3)."""
    clusters = simhash.near_duplicates(read_corpus(spark, folder), SIMHASH)
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return exact_dedup.exact_duplicates(read_corpus(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    docs = read_corpus(spark, folder)
    score = toxicity.score(
        train_toxicity_model(docs, read_corpus(spark, folder, "labels"))
    )
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit a toxicity classifier, excluding the held-out labels."""
    return toxicity.fit(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""

    def format_spans(spans_col: str) -> Column:
        entries = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    detections = pii.detect_pii(read_corpus(spark, folder))
    count_exprs = [
        f"bigint(size(filter(base, s -> s.kind = '{kind}'))) n_{kind}"
        for kind in BASE_KINDS
    ]
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, minus boilerplate shared with the nearest same-host page."""
    texts = extraction.extract_main_text(read_corpus(spark, folder, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) n_chars", "n_shared"
    )


def stored_token_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write token files in document id order and read back each document's offset and checksum."""
    output = output or create_scratch_folder(spark, "token-ids")
    tokenizer_path = tokens.resolve_tokenizer_path(BYTE_VOCABULARY)
    token_files.write_token_files(
        read_corpus(spark, folder), output, tokenizer_path, END_ID
    )
    stored_docs = token_files.read_documents(spark, output)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in a 10% sample."""
    return resampling.build_resample_report(
        read_corpus(spark, folder),
        read_corpus(spark, folder, "benchmark"),
        resampling.SamplingConfig(percent=10, min_words=20, seed=2024),
        resampling.FeatureConfig(longest=1, buckets=10_000),
    )
