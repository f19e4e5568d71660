"""Document Merkle trees, built with native Spark functions.

Each leaf is a paragraph (one line of text). Sections use content-defined chunking: a section ends at a blank line or
after a paragraph whose digest meets the boundary condition (probability 1/8), so an edit does not affect other
sections. Equal roots imply equal texts, and edits can be located by traversing only the branches that differ.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    rtrim,
    sha2,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from revlake.llm.tables import select_texts

# A phrase ends at a sentence boundary or after 64 characters. Its length is packed into the low byte of its hash.
_PHRASE = r"(?s)[^.!?\n]{0,63}."
_LENGTH_MASK = 0xFF


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of `root`, `sections` (each with a `digest` and `paragraphs`) and `phrases`.

    Digests are hex-encoded SHA-256. `phrases` holds a 64-bit hash of each distinct phrase, used to measure how much of
    an edited paragraph is unchanged. Null text is treated as empty.
    """
    text = coalesce(text, lit(""))
    paragraphs = transform(
        split(text, "\n"),
        lambda line: _let(_digest("paragraph", line), _mark_section_end(line)),
    )
    chunks = split(rtrim(array_join(paragraphs, "")), " ")
    sections = transform(
        chunks,
        lambda chunk: struct(
            _digest("section", chunk).alias("digest"),
            regexp_extract_all(chunk, lit(".{64}"), 0).alias("paragraphs"),
        ),
    )
    phrase_hashes = transform(
        regexp_extract_all(text, lit(_PHRASE), 0),
        lambda phrase: xxhash64(phrase)
        .bitwiseAND(~_LENGTH_MASK)
        .bitwiseOR(length(phrase)),
    )
    return _let(
        sections,
        lambda section_nodes: struct(
            _digest("document", array_join(section_nodes["digest"], "")).alias("root"),
            section_nodes.alias("sections"),
            array_distinct(phrase_hashes).alias("phrases"),
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted phrase overlap of two trees, from 0 to 1. Only identical texts score 1."""

    def count_chars(phrases: Column) -> Column:
        return aggregate(
            phrases,
            lit(0).cast("long"),
            lambda acc, x: acc + x.bitwiseAND(_LENGTH_MASK),
        )

    common_chars = count_chars(array_intersect(left["phrases"], right["phrases"]))
    similarity = (
        2
        * common_chars
        / (count_chars(left["phrases"]) + count_chars(right["phrases"]) + 1)
    )
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return the `doc_id` and Merkle `tree` of each row in `docs`.

    Null text is treated as empty, and long texts are not truncated. Null ids, duplicate ids and duplicate rows get no
    special handling. Other columns are ignored. Empty input produces empty output.
    """
    return select_texts(docs).select(
        "doc_id", build_merkle_tree(col("text")).alias("tree")
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `fingerprint` results, returning `doc_id`, `change`, `section` and `paragraph` per changed paragraph.

    `change` is 'removed' or 'added'. `section` and `paragraph` are zero-based indexes into the version that contains
    the paragraph. Only documents with different roots are expanded, and only their unmatched sections are compared.
    A document missing from one side is reported as entirely removed or added. Moving a paragraph changes the root but
    does not count as an edit. Rows with a null id cannot be matched and are dropped. For duplicate ids, the tree with
    the highest root digest is used.
    """
    max_tree = F.max(col("tree").dropFields("phrases"))
    old, new = (
        df.filter(col("doc_id").isNotNull()).groupBy("doc_id").agg(max_tree.alias(name))
        for df, name in ((before, "removed"), (after, "added"))
    )
    changed = old.join(new, "doc_id", "full").filter(
        ~col("removed.root").eqNullSafe(col("added.root"))
    )
    sections = changed.unpivot("doc_id", ["removed", "added"], "change", "tree").select(
        "doc_id", "change", posexplode("tree.sections").alias("section", "node")
    )
    preceding = (
        Window.partitionBy("doc_id", "change")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum(size("node.paragraphs")).over(preceding), lit(0))
    sections = _find_unmatched_nodes(
        sections.select(
            "doc_id", "change", "section", "node.*", offset.alias("offset")
        ),
        "section",
    )
    leaves = sections.drop("digest").select(
        "*", posexplode("paragraphs").alias("place", "digest")
    )
    leaves = _find_unmatched_nodes(
        leaves.withColumn("paragraph", col("offset") + col("place")), "paragraph"
    )
    return leaves.select("doc_id", "change", "section", "paragraph")


def _find_unmatched_nodes(nodes: DataFrame, order_col: str) -> DataFrame:
    """Match nodes across a document's two versions by digest and occurrence order, and return the unmatched ones."""
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "change", "digest").orderBy(order_col)
    )
    version_count = count("*").over(Window.partitionBy("doc_id", "digest", "repeat"))
    return (
        nodes.withColumn("repeat", occurrence)
        .withColumn("versions", version_count)
        .filter(col("versions") == 1)
    )


def _digest(level: str, content: Column) -> Column:
    """Hash `content` with a `level` prefix, so a leaf cannot collide with an internal node (domain separation)."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _mark_section_end(line: Column) -> Callable[[Column], Column]:
    """Return a function that appends a space to a paragraph's digest if the paragraph ends a section."""
    return lambda digest: when(
        (digest < "2") | (trim(line) == ""), concat(digest, lit(" "))
    ).otherwise(digest)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it."""
    return transform(array(value), body)[0]
