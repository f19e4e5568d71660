import hashlib
from random import Random

from pyspark.sql.functions import col, lit

from revlake.llm.merkle import (
    fingerprint,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def reference_merkle_root(text):
    def digest(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += digest("paragraph", line)
        if digest("paragraph", line) < "2" or not line.strip(" "):
            sections.append("")
    return digest(
        "document",
        "".join(digest("section", section) for section in sections if section),
    )


def test_root_hashes_match_iff_texts_match(spark, no_docs):
    many_lines = "\n".join(map(str, range(50_000)))
    rows = [
        *make_edge_case_rows(),
        *enumerate(["a\nb", "a\nb\n", "a\n\nb", "b\na", "a b", "\n", many_lines]),
    ]
    roots = collect_sorted_rows(
        fingerprint(with_clashing_columns(documents(spark, rows))), "tree.root"
    )
    assert roots == sorted((reference_merkle_root(row[1]),) for row in rows)
    assert len(set(roots)) == len({row[1] or "" for row in rows})
    assert fingerprint(no_docs).isEmpty()


def test_tree_similarity_reflects_text_overlap(spark):
    rng = Random(2)
    sentences = [f"{generate_text(rng, 7)}." for _ in range(80)]
    text = "".join(sentences[:40])
    variants = [
        text,
        "".join(reversed(sentences[:40])),
        "".join(sentences[10:50]),
        "".join(sentences[40:]),
        None,
    ]
    trees_df = documents(spark, enumerate(variants)).select(
        "doc_id", build_merkle_tree(col("text")).alias("tree")
    )
    identical, reordered, edited, unrelated, missing = (
        similarity
        for _, similarity in collect_sorted_rows(
            trees_df.select(
                "doc_id", tree_similarity(col("tree"), build_merkle_tree(lit(text)))
            )
        )
    )
    assert (
        identical == 1 > reordered > 0.99
        and 0.7 < edited < 0.8
        and unrelated == missing == 0
    )


def test_locate_edits_reports_added_and_removed_paragraphs(spark):
    lines = [f"line {i}" for i in range(200)]
    edited_lines = [
        *lines[:20],
        "new",
        *lines[20:90],
        *lines[91:150],
        "rewritten",
        *lines[151:],
        lines[3],
    ]
    before_df = documents(
        spark,
        [(1, "\n".join(lines)), (2, "same"), (2, "same"), (3, "gone"), (None, "a")],
    )
    after_df = documents(
        spark, [(1, "\n".join(edited_lines)), (2, "same"), (4, None), (None, "b")]
    )
    assert collect_sorted_rows(
        locate_edits(fingerprint(before_df), fingerprint(after_df)),
        "doc_id",
        "change",
        "paragraph",
    ) == [
        (1, "added", 20),
        (1, "added", 150),
        (1, "added", 200),
        (1, "removed", 90),
        (1, "removed", 150),
        (3, "removed", 0),
        (4, "added", 0),
    ]
