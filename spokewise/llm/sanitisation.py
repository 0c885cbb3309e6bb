"""Removing personal data, and the words from which a reader of the corpus could infer it.

Masking an address is in vain if a rare name beside it occurs nowhere else. The measure for that is
the one of Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization"
(2016). Everything here is built of SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    encode,
    explode,
    format_string,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    log,
    lower,
    octet_length,
    posexplode_outer,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from spokewise.llm.identifiers import find_identifiers, has_match
from spokewise.llm.rows import unwrap_rows, wide_hash, join_row_results
from spokewise.operators.joins import join_many_to_many, join_skewed
from spokewise.operators.skew import estimate_size_bytes
from spokewise.sources.scratch import materialize

# What stands between terms: anything but letters, their marks, and digits.
_SEPARATOR = r"[^\p{L}\p{M}\p{N}]"

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"

# The stored text whose words one task sorts. As rows, they take many times as much room.
_TEXT_BYTES_PER_TASK = 2 * 1024 * 1024

# Common terms are in at least this share of the documents. Only so many of them, up to this length,
# are broadcast, however large the corpus. The choice decides what is shuffled, never a result.
_COMMON_SHARE = 0.0001
_COMMON_TERMS = 50_000
_COMMON_TERM_BYTES = 32


def initials(term: Column) -> Column:
    """Generalise a term to its first two characters, as one does a postcode to its region."""
    return when(F.length(term) > 4, concat(left(term, lit(2)), lit("*")))


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_documents: int = 1,
    generalise: Callable[[Column], Column] = initials,
) -> DataFrame:
    """Return every row with its `text` sanitised, and the `spans` of the original that changed.

    Email addresses, IP addresses, card numbers and phone numbers are the protected entities, and
    each becomes a mask such as `[EMAIL]`. A lower-cased term co-occurs with an entity if it stands
    anywhere in the same text. Its disclosure is their pointwise mutual information as a part of the
    entity's own information, from counts over all documents; 1 means that the term gives the entity
    away. Where that exceeds `max_disclosure`, every occurrence of the term in the entity's texts is
    generalised if the broader term is safe, and otherwise removed. `generalise` may look up a
    taxonomy, and gives null where it knows nothing broader. A text without entities never changes.

    One document is evidence enough, so any word that only an entity's document has is changed, be
    it a name or a typing error. A higher `min_documents` spares pairs that fewer documents hold.

    A span has a `start` and an exclusive `end` in code points, a `kind` (`email`, `ip`, `card`,
    `phone` or `term`) and a `replacement`. Spans are in the order of the text. Those of different
    entities may overlap, and then the first one's mask stands for both.

    A null or empty text stays as it is and has no spans. Repeated rows each count as a document,
    and a null `doc_id` is an id like any other. A column called `spans` is replaced. An empty table
    gives no rows.
    """
    candidates = materialize(
        docs.where(has_match(col("text"))).select("doc_id", "text")
    )
    mentions = materialize(find_identifiers(candidates))
    entities = materialize(_entity_documents(mentions))
    texts = materialize(_entity_texts(candidates, entities))
    revealing = materialize(
        _find_revealing_terms(
            docs, texts, entities, max_disclosure, min_documents, generalise
        )
    )
    span = ("row_key", "start", "end", "kind", "replacement")
    masks = mentions.withColumn("replacement", format_string("[%s]", upper("kind")))
    terms = _find_term_occurrences(texts, revealing).withColumn("kind", lit("term"))
    found = join_row_results(
        docs, _collect_document_edits(masks.select(*span).union(terms.select(*span)))
    )
    found = found.withColumn(
        "points", when(isnotnull("edits"), encode("row.text", "UTF-32"))
    )
    spans = transform("edits", lambda edit: edit.dropFields("covered"))
    return unwrap_rows(
        found,
        text=when(isnull("edits"), col("row.text")).otherwise(_apply_edits()),
        spans=coalesce(spans, array().cast(_SPANS_SCHEMA)),
    )


def _explode_distinct_terms() -> Column:
    """One row per different `term` of a text."""
    # Separators become spaces first, since the lower case of a sigma depends on what follows it.
    terms = split(lower(regexp_replace("text", f"{_SEPARATOR}+", " ")), " ")
    return explode(array_remove(array_distinct(terms), "")).alias("term")


def _find_term_occurrences(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    """Each `revealing` term wherever it stands in its text: `start`, `end` and `replacement`.

    Texts are dealt out whole, together with their revealing terms, and split only then. A window
    hands each replacement to its occurrences, since a join by term would shuffle every word.
    """
    partitions = max(
        texts.sparkSession._jconf.numShufflePartitions(),
        estimate_size_bytes(texts) // _TEXT_BYTES_PER_TASK,
    )
    parts = posexplode_outer(split("text", _SEPARATOR)).alias("number", "part")
    so_far = Window.partitionBy("row_key").orderBy("number")
    same_term = Window.partitionBy("term", "row_key")
    length = F.length("part")
    return (
        texts.unionByName(revealing, allowMissingColumns=True)
        .repartition(partitions, "row_key")
        .select("row_key", "term", "replacement", parts)
        .where((length > 0) | isnotnull("term"))
        .withColumn("end", (F.sum(length).over(so_far) + col("number")).cast("int"))
        .withColumns(
            {"term": coalesce("term", lower("part")), "start": col("end") - length}
        )
        .withColumn("replacement", F.max("replacement").over(same_term))
        .where(isnotnull("start") & isnotnull("replacement"))
        .select("row_key", "start", "end", "replacement")
    )


def _entity_documents(mentions: DataFrame) -> DataFrame:
    """Each `entity` with each `row_key` that holds it, and how many documents are `with_entity`.

    Entities that are in just the same documents are given away by the same terms, so one stands for
    all of them. Otherwise a list of addresses would cost the square of its length.
    """
    held = materialize(mentions.select("entity", "row_key", "copies").distinct())
    entities = (
        held.withColumn("digest", wide_hash("row_key"))
        .groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            *(bit_xor(f"digest.{half}").alias(half) for half in ("high", "low")),
        )
        .groupBy("with_entity", "high", "low")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "with_entity")
    )
    return join_skewed(held, materialize(entities), ["entity"], "row_key")


def _entity_texts(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """Each `text` that holds an entity, once, and how many documents are `with_top_entity`."""

    def texts_of(held: DataFrame) -> DataFrame:
        tops = held.groupBy("row_key").agg(
            F.max("with_entity").alias("with_top_entity")
        )
        return join_row_results(docs, tops, "inner").select(
            "row_key", "row.text", "with_top_entity"
        )

    # Only repeated rows need a shuffle to become distinct.
    is_repeated = col("copies") > 1
    repeated = texts_of(entities.where(is_repeated)).distinct()
    return texts_of(entities.where(~is_repeated)).union(repeated)


def _find_rare_terms(
    texts: DataFrame, vocabulary: DataFrame, documents: int
) -> DataFrame:
    """Each `term` of a `row_key` whose count `with_term` is within its text's `ceiling`."""
    common = materialize(
        vocabulary.where(col("with_term") >= _COMMON_SHARE * documents)
        .where(octet_length("term") <= _COMMON_TERM_BYTES)
        .orderBy(desc("with_term"), "term")
        .limit(_COMMON_TERMS)
        .toDF("common", "with_common")
    )
    too_common = (col("term") == col("common")) & (col("with_common") > col("ceiling"))
    terms = texts.select("row_key", "ceiling", _explode_distinct_terms())
    terms = terms.join(broadcast(common), too_common, "left_anti")
    # Much of a vocabulary is in a single document, a count that need not be shuffled to be known.
    repeated = vocabulary.where(col("with_term") > 1)
    return (
        join_skewed(terms, repeated, ["term"], "row_key", "left")
        .fillna({"with_term": 1})
        .where(col("with_term") <= col("ceiling"))
        .drop("ceiling")
    )


def _find_revealing_terms(
    docs: DataFrame,
    texts: DataFrame,
    entities: DataFrame,
    max_disclosure: float,
    min_documents: int,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Each `term` of a `row_key` that discloses too much of an entity there, and its `replacement`.

    `texts` are those of `docs` that hold an entity, once each.
    """
    documents = max(docs.count(), 1)
    chance = col("with_entity") / documents

    def discloses(together: str, holders: str) -> Column:
        chance_given_term = least(lit(1.0), col(together) / col(holders))
        return log(chance_given_term / chance) > max_disclosure * -log(chance)

    vocabulary = materialize(
        docs.select(_explode_distinct_terms())
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    # A broader term is in at least as many documents as the commonest term that it stands for.
    broader = generalise(col("term")).alias("broader")
    broader_terms = vocabulary.groupBy(broader).agg(
        F.max("with_term").alias("with_broader")
    )

    # A term tells at most its own information. In more documents than this, it has too little to
    # give away even the commonest entity of its text, let alone a rarer one.
    ceiling = ceil(
        documents * F.pow(col("with_top_entity") / documents, max_disclosure)
    )
    terms = materialize(
        _find_rare_terms(texts.withColumn("ceiling", ceiling), vocabulary, documents)
    )
    # A term that would be harmless even in all of an entity's documents needs no count.
    pairs = join_many_to_many(terms, entities, ["row_key"], "term", "entity")
    pairs = materialize(pairs.where(discloses("with_entity", "with_term")))
    revealing = materialize(
        pairs.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"))
        .where((col("together") >= min_documents) & discloses("together", "with_term"))
        .withColumn("broader", broader)
    )

    # At worst, the broader term stands beside the entity in all of its documents.
    is_safe = isnotnull("with_broader") & ~discloses("with_entity", "with_broader")
    replacements = join_skewed(
        revealing, broader_terms, ["broader"], "term", "left"
    ).select(
        "entity",
        "term",
        when(is_safe, col("broader")).otherwise("").alias("replacement"),
    )
    return (
        join_skewed(pairs, materialize(replacements), ["entity", "term"], "row_key")
        .groupBy("row_key", "term")
        .agg(F.min("replacement").alias("replacement"))
    )


def _collect_document_edits(spans: DataFrame) -> DataFrame:
    """The `edits` of each `row_key`: its spans in order, each with what earlier ones `covered`.

    A term that is part of another entity is left to that entity's mask.
    """
    document = Window.partitionBy("row_key")
    is_term = col("kind") == "term"
    begun = document.orderBy(when(is_term, col("end") - 1).otherwise(col("start")))
    masked_to = F.max(when(~is_term, col("end")).otherwise(0)).over(begun)
    order = ("start", "end", "kind")
    earlier = document.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    edit = struct(*order, "replacement", "covered")
    return (
        spans.withColumn("masked_to", masked_to)
        .where(~is_term | (col("masked_to") <= col("start")))
        .withColumn("covered", coalesce(F.max("end").over(earlier), lit(0)))
        .groupBy("row_key")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def _apply_edits() -> Column:
    """The text with its `edits` made, from `points`, which is the text in UTF-32.

    In UTF-8, each cut would have to count code points from the beginning of the text.
    """

    def between(start: Column, end: Column) -> Column:
        # The decoder drops one byte order mark, which must not be the text's own.
        piece = substring("points", 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(b"\x00\x00\xfe\xff"), piece), "UTF-32")

    def up_to(edit: Column) -> Column:
        kept = concat(between(edit.covered, edit.start), edit.replacement)
        return when(edit.start >= edit.covered, kept)

    rest = between(array_max("edits.end"), (F.length("points") / 4).cast("int"))
    return concat(array_join(transform("edits", up_to), ""), rest)
