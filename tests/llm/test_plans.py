"""Check that operators documented as Spark-native use only built-in functions in every table they store or return."""

import re

from revlake.llm import decontamination, merkle, mixing, sharding
from revlake.llm.tables import store


def test_physical_plans_have_no_python_udfs_or_cross_joins(
    spark, odd_docs, tmp_path, monkeypatch, capsys
):
    def explain_and_store(df, label):
        df.explain()
        return store(df, label)

    for module in (decontamination, mixing):
        monkeypatch.setattr(module, "store", explain_and_store)
    docs_df = store(odd_docs.where("length(text) < 1000"), "documents")
    slot_map = sharding.rebalance(
        docs_df, sharding.SlotMapStore(spark, str(tmp_path)), 2
    )
    targets_df = mixing.with_targets(
        mixing.with_cycling_weights(mixing.source_sizes(docs_df), [1])
    )

    decontamination.decontaminate(
        docs_df, docs_df.withColumnRenamed("doc_id", "item_id")
    ).explain()
    merkle.locate_edits(
        merkle.fingerprint(docs_df), merkle.fingerprint(docs_df)
    ).explain()
    sharding.assign_shards(mixing.mix_corpus(docs_df, targets_df), slot_map).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 7
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
