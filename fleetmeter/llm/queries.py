"""Queries that run the corpus operators on full tables in a data directory. Each takes `(spark, data_dir)`."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    expr,
    floor,
    get,
    length,
    lit,
    posexplode,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from fleetmeter.llm import warc
from fleetmeter.llm.embedding_dedup import find_embedding_duplicates
from fleetmeter.llm.exact_dedup import find_exact_duplicates
from fleetmeter.llm.html_extraction import extract_main_text
from fleetmeter.llm.language_id import LanguageProfiles
from fleetmeter.llm.lattice import PieceModel
from fleetmeter.llm.lm_scoring import LatticeLanguageModel
from fleetmeter.llm.mixing import Mixture, assign_cyclic_weights, mix_sources
from fleetmeter.llm.ngram_join import jaccard_join
from fleetmeter.llm.packing import pack_documents
from fleetmeter.llm.resampling import ImportanceModel, resample
from fleetmeter.llm.substring_dedup import remove_duplicate_substrings
from fleetmeter.llm.token_store import TokenStore
from fleetmeter.llm.tokens import DocumentEncoder, vocabulary_path
from fleetmeter.llm.whitening import Moments, Whitening, is_finite_vector
from fleetmeter.queries import SNAPSHOT_TIME
from fleetmeter.sources.tables import table_path
from fleetmeter.workspace import run_folder, working_table


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches at a cosine similarity of at least 0.95, and its connected component."""
    return find_embedding_duplicates(
        load(spark, data_dir, "embeddings"), threshold=0.95
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 256 to 2048 tokens and return each piece's position and token checksum."""
    return compute_piece_checksums(
        build_standard_packing(load(spark, data_dir, "documents"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = load(spark, data_dir, "documents")
    is_held_out = is_in_fold(2, of=4)
    predictions = LanguageProfiles.learn(documents.filter(~is_held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def lattice_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a fifth of the documents from training."""
    documents = load(spark, data_dir, "documents")
    is_held_out = is_in_fold(1, of=5)
    vocabulary = PieceModel.from_sentencepiece(vocabulary_path("piece_bpe_32k.model"))
    scores = LatticeLanguageModel.learn(
        documents.filter(~is_held_out), vocabulary
    ).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record."""
    archive_dir = run_folder(spark, "archives")
    warc.write_archives(
        warc.build_page_chunks(
            load(spark, data_dir, "pages"), SNAPSHOT_TIME, revisit_bytes=1000
        ),
        archive_dir,
    )
    return warc.resolve_records(warc.read_chunks(spark, archive_dir)).drop("url")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(load(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def ngram_jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's matches at a word 5-gram Jaccard similarity of at least 0.8, and its cluster."""
    return jaccard_join(
        load(spark, data_dir, "documents"), threshold=0.8, words=5
    ).drop("rows")


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a grammar-compressed token store and read back each document's position and checksum."""
    store = TokenStore(spark, run_folder(spark, "token-store"))
    encoder = DocumentEncoder.from_file(vocabulary_path("word_bpe_49k.json"), end_id=2)
    store.write(load(spark, data_dir, "documents"), encoder)
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id of the document to keep, and the text's SHA-256."""
    groups = find_exact_duplicates(load(spark, data_dir, "documents"), digest_all=True)
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mixture takes from each document."""
    return build_standard_mixture(load(spark, data_dir, "documents")).decisions()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining bytes."""
    return remove_duplicate_substrings(
        load(spark, data_dir, "documents"), window_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark texts, and its rank in a 5% sample."""
    documents = load(spark, data_dir, "documents")
    model = ImportanceModel.fit(
        documents, load(spark, data_dir, "benchmark"), buckets=10_000, orders=3
    )
    result = resample(documents, model, share=0.05, min_words=20, seed=42)
    return result.scores.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to steps of 1/256 and whiten them on the distinct vectors' top four principal components."""
    embedding = col("embedding").cast("array<double>")
    quantized = transform(embedding, lambda x: floor(256 * x)).alias("steps")
    vectors = (
        load(spark, data_dir, "embeddings")
        .filter(is_finite_vector(embedding))
        .select("vec_id", quantized)
    )
    distinct_vectors = working_table(
        vectors.select("steps").distinct(), "distinct-vectors"
    )
    whitening = Whitening.fit(distinct_vectors, "steps", components=4)
    count = whitening.moments.count
    has_expected_size = size("steps") == len(whitening.axes)
    with_deviation = vectors.filter(has_expected_size).withColumn(
        "deviation",
        _scaled_squared_deviation(distinct_vectors.filter(has_expected_size), count),
    )
    whitened = whitening.apply(with_deviation, "steps")
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(whitening.explained.tolist()).cast("array<double>"), "at").alias(
            "explained"
        ),
        lit(
            Moments.of(
                whitening.apply(distinct_vectors, "steps"), "whitened"
            ).identity_error()
        ).alias("identity_error"),
    )


def _scaled_squared_deviation(training_vectors: DataFrame, count: int) -> Column:
    """Return the exact squared distance of `steps` from the training mean, times `count` squared; null on bigint overflow."""
    entries = training_vectors.select(posexplode("steps").alias("at", "entry"))
    totals = (
        entries.groupBy("at")
        .agg(expr("try_cast(sum(CAST(entry AS decimal(38))) AS bigint)"))
        .collect()
    )
    sums = lit([total for _, total in sorted(totals)]).cast("array<long>")
    diffs = zip_with(
        "steps", sums, lambda x, total: try_subtract(try_multiply(x, lit(count)), total)
    )
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def build_standard_mixture(documents: DataFrame, whole: bool = False) -> Mixture:
    """Mix sources with cyclic weights 1, 2 and 3, a budget of the corpus word count, and at most three epochs each."""
    return mix_sources(
        documents,
        assign_cyclic_weights(documents, (1, 2, 3)),
        budget_share=1.0,
        max_epochs=3,
        whole=whole,
    )


def build_standard_packing(documents: DataFrame) -> DataFrame:
    """Pack documents into the default tiers using byte-level BPE, with id 1 as the end-of-document token."""
    return pack_documents(
        documents,
        DocumentEncoder.from_file(vocabulary_path("byte_bpe_50k.json"), end_id=1),
    )


def compute_piece_checksums(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each packed piece's position and the CRC-32 of its token ids, followed by `extra_cols`."""
    placement_cols = (
        "sequence_id",
        "offset",
        "window",
        "step_id",
        "rank",
        "copy",
        *extra_cols,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *placement_cols,
    )


def is_in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def load_duckdb_sql(name: str) -> str:
    """Read the DuckDB SQL that cross-checks the named query from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
