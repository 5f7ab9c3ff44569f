"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every stage except
the last preserves its input columns, and empty input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.llm import queries
from fleetmeter.llm.exact_dedup import drop_exact_duplicates
from fleetmeter.llm.language_id import LanguageProfiles
from fleetmeter.llm.ngram_join import drop_near_duplicates
from fleetmeter.workspace import working_table

log = logging.getLogger(__name__)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose entire text is in exactly one of the languages learned from the labelled rows.

    Rows whose text is null or has no letters are dropped. If no language can be learned, only those rows are dropped
    and a warning is logged. A row's own label and id do not affect the filter, and duplicate rows are preserved.
    """
    profiles = LanguageProfiles.learn(docs)
    if profiles.is_empty:
        log.warning(
            "no document has both a language label and a letter, so none is rejected for its language"
        )
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return profiles.keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, keeping the largest id. Null text counts as empty, and null ids rank lowest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (word 5-gram Jaccard threshold of 0.8).

    Rows with no words or no id never match and are kept. Texts are compared in full, regardless of length. Rows that
    share an id are treated as one document, and only one of them is kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, without truncation, so that the sources reach their target weights.

    A null source is its own group, and null text has zero words. Tied rows, such as duplicates, are sampled equally.
    """
    return queries.build_standard_mixture(docs, whole=True).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into sequences and return the packed pieces.

    Null text yields only the EOS token, long texts are split into multiple pieces, and length ties are broken by id.
    """
    return queries.compute_piece_checksums(queries.build_standard_packing(docs), "ids")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = working_table(stage(spark, docs, sf_dir), name)
    return docs
