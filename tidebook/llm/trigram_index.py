"""An inverted index from trigrams to documents, as a plain table that can be stored and queried many times.

Postings are bitmaps: a row (trigram, block, docs) has one bit for each of the 64 consecutive doc_ids in its block.
This keeps the posting lists of common trigrams small, distributes them across tasks, and makes intersection a bitwise AND.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.corpus import sanitize_text
from tidebook.llm.trigram_query import TrigramQuery

BLOCK_BITS = 6
BLOCK_SIZE = 2**BLOCK_BITS


def posting_block(doc_id: Column) -> Column:
    """Return the id of the block that holds a document's postings."""
    return F.shiftright(doc_id.cast("long"), BLOCK_BITS)


def posting_bit(doc_id: Column) -> Column:
    """Return the document's bitmask within its block."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(doc_id, F.lit(BLOCK_SIZE)).cast("int"),
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return trigram, block and docs for all lowercased ASCII trigrams. Each non-ASCII run is replaced with a space.

    Rows with a null doc_id are dropped, and rows with the same doc_id share postings. Spark pushes a filter on `trigram`
    below the aggregation, so an index that is not materialized is built only for the queried trigrams.
    """
    doc_id = F.col("doc_id")
    # Cast to binary so that substring runs in constant time at any offset.
    normalized = F.regexp_replace(F.lower(sanitize_text()), r"[^\x00-\x7F]+", " ").cast(
        "binary"
    )
    texts = docs.where(doc_id.isNotNull()).select(
        posting_block(doc_id).alias("block"),
        posting_bit(doc_id).alias("bit"),
        normalized.alias("text"),
    )
    starts = F.when(F.length("text") >= 3, F.sequence(F.lit(1), F.length("text") - 2))
    trigram = F.substring("text", F.col("start"), 3).cast("string").alias("trigram")
    return (
        texts.withColumn("start", F.explode(starts))
        .groupBy(trigram, "block")
        .agg(F.bit_or("bit").alias("docs"))
    )


@dataclass(frozen=True)
class _Postings:
    bits: Column

    def __and__(self, other: "_Postings") -> "_Postings":
        return _Postings(self.bits.bitwiseAND(other.bits))

    def __or__(self, other: "_Postings") -> "_Postings":
        return _Postings(self.bits.bitwiseOR(other.bits))


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return the blocks with candidates: the block id as `key`, plus a bitmap column of matches named after each query."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings_map = F.map_from_entries(
        F.collect_list(F.struct("trigram", "docs"))
    ).alias("postings")
    blocks = (
        index.where(F.col("trigram").isin(query_trigrams))
        .groupBy(F.col("block").alias("key"))
        .agg(postings_map)
    )

    def get_postings(trigram: str) -> _Postings:
        return _Postings(F.coalesce(F.col("postings")[trigram], F.lit(0)))

    results = blocks.select(
        "key",
        *(
            query.evaluate(get_postings).bits.alias(name)
            for name, query in queries.items()
        )
    )
    return results.where(F.exists(F.array(*queries), lambda bits: bits != 0))


def explode_candidate_documents(blocks: DataFrame) -> DataFrame:
    """Explode `search_index` results to one row per document that satisfies any query, with its doc_id as `key`."""
    bitmap_cols = blocks.drop("key").columns
    first_doc_id = F.shiftleft("key", BLOCK_BITS)
    candidate_bits = reduce(
        lambda left, right: left.bitwiseOR(right), map(F.col, bitmap_cols)
    )
    exploded = blocks.select(
        F.explode(F.sequence(first_doc_id, first_doc_id + (BLOCK_SIZE - 1))).alias(
            "key"
        ),
        *bitmap_cols
    )
    return exploded.where(candidate_bits.bitwiseAND(posting_bit(F.col("key"))) != 0)
