"""Store a corpus as a single stream of token ids in ascending document order, split into grammar-compressed shards.

A store is a directory with two Parquet tables. `shards` has one row per shard, containing its document ids and
lengths and its `Grammar` fields. `index` records each shard's offset in the stream and is written last.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from fleetmeter.llm.arrays import Ragged, lengths_to_bounds
from fleetmeter.llm.grammar import Grammar
from fleetmeter.llm.tasks import Batches, Columns, map_chunks, map_partitions
from fleetmeter.llm.tokens import DocumentEncoder
from fleetmeter.operators.lookup import Lookup
from fleetmeter.operators.ordering import add_preceding_sum

SHARD_TEXT_BYTES = 2**22

_SHARD_CONTENT_SCHEMA = (
    "tokens long, doc_ids array<long>, doc_tokens array<long>, "
    + ", ".join(f"{name} binary" for name in Grammar._fields)
)


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token store in `folder`."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        encoder: DocumentEncoder,
        shard_bytes: int = SHARD_TEXT_BYTES,
    ) -> None:
        """Tokenize documents (`doc_id`, `text`) into a new store, with about `shard_bytes` of text per shard.

        Null or empty text encodes to just the end-of-document id. A document is never split across shards.
        Every row is stored: null ids sort first, and duplicate ids are ordered by a hash of their text.
        Other columns are ignored. Empty input produces an empty store.
        """
        texts = documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = map_chunks(
            sorted_texts,
            partial(_compress_shard, encoder),
            _SHARD_CONTENT_SCHEMA,
            size=shard_bytes,
        )
        shards.withColumn("shard", monotonically_increasing_id()).write.parquet(
            f"{self.folder}/shards"
        )
        index = add_preceding_sum(
            self._shards().select("shard", "tokens"), [], ["shard"], "tokens", "first"
        )
        index.write.parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset, `n_tokens` and `ids` (little-endian 32-bit integers)."""
        shards = Lookup.measure(self._index().drop("tokens")).attach(
            self._shards(), ["shard"]
        )
        return map_partitions(
            shards,
            _expand_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the token `ids` in [`start`, `stop`), as one row per overlapping shard with its own `start` offset."""
        overlapping = self._index().filter(
            f"greatest(first, {start:d}) < least(first + tokens, {stop:d})"
        )
        min_shard, max_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
        shards = (
            self._shards()
            .filter(col("shard").between(min_shard, max_shard))
            .drop("doc_ids", "doc_tokens")
        )
        shards_with_offsets = Lookup.measure(overlapping.drop("tokens")).attach(
            shards, ["shard"]
        )
        return map_partitions(
            shards_with_offsets,
            partial(_expand_span, start, stop),
            "start long, ids binary",
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(f"shard long, {_SHARD_CONTENT_SCHEMA}").parquet(
            f"{self.folder}/shards"
        )

    def _index(self) -> DataFrame:
        return self.spark.read.schema("shard long, tokens long, first long").parquet(
            f"{self.folder}/index"
        )


def _compress_shard(encoder: DocumentEncoder, portion: pa.Table) -> Columns:
    tokens = encoder.encode(portion["text"])
    shard = {
        "tokens": len(tokens.values),
        "doc_ids": portion["doc_id"].to_pylist(),
        "doc_tokens": tokens.lengths,
    }
    return {
        name: [value]
        for name, value in (shard | Grammar.of(tokens.values).to_bytes()).items()
    }


def _iter_shards(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _expand_documents(batches: Batches) -> Iterator[Columns]:
    for shard in _iter_shards(batches):
        tokens = Ragged(
            Grammar.from_bytes(shard).expand(0, shard["tokens"]),
            lengths_to_bounds(shard["doc_tokens"]),
        )
        yield {
            "doc_id": shard["doc_ids"],
            "start": shard["first"] + tokens.bounds[:-1],
            "n_tokens": tokens.lengths,
            "ids": tokens.as_binary(),
        }


def _expand_span(start: int, stop: int, batches: Batches) -> Iterator[Columns]:
    for shard in _iter_shards(batches):
        low = max(start - shard["first"], 0)
        high = min(stop - shard["first"], shard["tokens"])
        yield {
            "start": [shard["first"] + low],
            "ids": [Grammar.from_bytes(shard).expand(low, high).tobytes()],
        }
