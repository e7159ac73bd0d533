"""Shared corpus helpers for reading tables, tokenizing text and building document keys.

Each operator reads only the columns it references, so extra columns never cause name collisions.
Null text is treated as empty. Ids may be null or duplicated, so results are joined back to the
documents on ``document_key`` rather than on the id alone.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.joins import (
    broadcast_if_small,
    apply_join_hint,
    estimate_size_bytes,
    shuffled,
)
from courtledger.operators.skew import get_skew_threshold
from courtledger.operators.timeline import PrecedingAggregate, OrderedWindow
from courtledger.sources.archive import spread, table_path
from courtledger.workspace import checkpoint, measured

WHITESPACE_CHARS = r"\x20\x09-\x0D"

_DIGEST_COLUMNS = ("text", "lang", "source")
# Exactly the type a key has when read back from storage, so joins avoid a cast and its shuffle.
_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"
# Duplicates of a document are joined to their results in blocks of this size.
_DUPLICATES_PER_BLOCK = 1024


def read_corpus(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``corpus_dir``."""
    return spread(spark.read.parquet(table_path(corpus_dir, name)), corpus_dir, name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key(documents: DataFrame) -> Column:
    """Build the non-null ``doc_key`` from the id and a digest of text, language and source.

    Rows with the same key are duplicates of one document.
    """
    digest_columns = [name for name in _DIGEST_COLUMNS if name in documents.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    digest = F.xxhash64(*digest_columns, *map(F.isnull, digest_columns))
    return F.struct("doc_id", digest).cast(_KEY_TYPE).alias("doc_key")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``documents``, unchanged, whose ``doc_key`` is not in ``rejected``."""
    keys = broadcast_if_small(rejected.select("doc_key"))
    return (
        _pack_documents(documents)
        .join(keys, "doc_key", "left_anti")
        .select("document.*")
    )


def deduplicate_by_key(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``documents`` per ``kept`` key, chosen independently of row order.

    ``keep_flags`` must have as many rows per ``doc_key`` as ``documents``, so that only duplicates
    need to be aggregated.
    """
    affected_keys = (
        keep_flags.groupBy("doc_key", "kept").count().filter("NOT kept OR count > 1")
    )
    affected_keys, metrics = measured(
        checkpoint,
        affected_keys,
        repeated=F.count_if("kept"),
        size=estimate_size_bytes(affected_keys),
    )
    packed = _pack_documents(documents)
    affected_keys = apply_join_hint(affected_keys, metrics["size"])
    deduped = packed.join(affected_keys, "doc_key", "left_anti")
    if metrics["repeated"]:
        duplicates = packed.join(affected_keys.filter("kept"), "doc_key", "left_semi")
        deduped = deduped.union(
            duplicates.groupBy("doc_key").agg(F.min_by("document", _variant_digest()))
        )
    return deduped.select("document.*")


def attach_documents(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Join each row of ``results`` to its row of ``documents``, added as the ``document`` struct.

    ``results`` must have distinct rows and as many rows per ``doc_key`` as ``documents``. Exact
    duplicates are deduplicated before the join. Duplicates that differ in other columns, or exceed
    the skew threshold, are instead paired one-to-one with their results.
    """
    packed = _pack_documents(documents)
    skew_threshold = get_skew_threshold(documents.sparkSession)
    if results.groupBy("doc_key").count().filter("count > 1").isEmpty():
        return packed.join(broadcast_if_small(results), "doc_key")

    needs_pairing = (F.min(_variant_digest()) < F.max(_variant_digest())) | (
        F.count("*") > skew_threshold
    )
    pairing_keys = (
        packed.groupBy("doc_key").agg(needs_pairing.alias("special")).filter("special")
    )
    pairing_keys, metrics = measured(
        checkpoint, pairing_keys, size=estimate_size_bytes(pairing_keys)
    )
    if not metrics["size"]:
        return packed.dropDuplicates(["doc_key"]).join(shuffled(results), "doc_key")

    def join_pairing_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(apply_join_hint(pairing_keys, metrics["size"]), "doc_key", how)

    regular = join_pairing_keys(packed, "left_anti").dropDuplicates(["doc_key"])
    regular = regular.join(shuffled(join_pairing_keys(results, "left_anti")), "doc_key")
    duplicates = join_pairing_keys(packed, "left_semi").withColumn(
        "variant", _variant_digest()
    )
    return regular.union(
        _pair_duplicates_with_results(
            duplicates, join_pairing_keys(results, "left_semi")
        )[regular.columns]
    )


def _pair_duplicates_with_results(
    duplicates: DataFrame, results: DataFrame
) -> DataFrame:
    """Number the results per key and assign each ``variant`` a range sized to its row count."""
    variants = duplicates.groupBy("doc_key", "variant").agg(
        F.first("document").alias("document"), F.count("*").alias("copies")
    )
    blocks_expr = (
        f"sequence(low div {_DUPLICATES_PER_BLOCK}, high div {_DUPLICATES_PER_BLOCK})"
    )
    variant_ranges = (
        OrderedWindow(["doc_key"], ["variant"], crowded=True)
        .look_back(variants, before=PrecedingAggregate("sum", "copies"))
        .selectExpr("*", "nvl(before, 0) + 1 AS low", "nvl(before, 0) + copies AS high")
        .selectExpr(
            "doc_key", "document", "low", "high", f"explode({blocks_expr}) AS block"
        )
    )
    numbered = OrderedWindow(
        ["doc_key"], results.drop("doc_key").columns, True
    ).look_back(results)
    result_blocks = numbered.selectExpr(
        "*", f"position div {_DUPLICATES_PER_BLOCK} AS block"
    )
    return variant_ranges.join(result_blocks, ["doc_key", "block"]).filter(
        "position BETWEEN low AND high"
    )


def _pack_documents(documents: DataFrame) -> DataFrame:
    return documents.select(document_key(documents), F.struct("*").alias("document"))


def _variant_digest() -> Column:
    """Hash the ``document`` fields not covered by the key's digest, regardless of their types."""
    other_fields = F.col("document").dropFields(*_DIGEST_COLUMNS)
    # JSON preserves nulls and field boundaries but rounds timestamps; the string cast does not round.
    return F.xxhash64(F.to_json(other_fields), other_fields.cast("string"))
