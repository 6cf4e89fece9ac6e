from collections import Counter

import pytest

import corpus_pipeline
from skytally.storage import files
from skytally.storage.scratch import get_scratch_root
from tests.llm.corpora import create_df, make_edge_case_documents, prose


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The insult marks the toxic examples in this synthetic corpus.
    rows = [
        (n, prose(n, 80) + " scoundrel" * (n % 5 == 0), "abc"[n % 3])
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 300)]
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows += [
        (500, rows[1][1], "a"),
        (501, rows[2][1].replace(" ", "\n"), "a"),
        *make_edge_case_documents(),
    ]

    docs = input_df = create_df(spark, rows)
    id_counts = {"input": Counter(row[0] for row in rows)}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        per_doc_df = docs.where("start = 0") if name == "packing" else docs
        id_counts[name] = Counter(
            row.doc_id for row in per_doc_df.select("doc_id").collect()
        )

    assert id_counts["input"] - id_counts["toxicity"] == Counter(range(100, 400, 5))
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter(
        [101, 1, None, 4, 4]
    )
    assert id_counts["exact_dedup"] - id_counts["simhash_near_dedup"] == Counter(
        [501, 3, 6, 8]
    )
    assert id_counts["mixing"].keys() <= id_counts["simhash_near_dedup"].keys()
    copies = [
        count / id_counts["simhash_near_dedup"][n]
        for n, count in id_counts["mixing"].items()
    ]
    assert max(copies) == 3
    assert id_counts["packing"] == id_counts["mixing"]


def test_pipeline_fills_sequences_and_cleans_up_intermediate_outputs(spark, typical):
    existing_entries = set(files.names(get_scratch_root(spark)))
    chunks = corpus_pipeline.run(spark, typical).toPandas()
    remaining_prefixes = {
        name.split("-")[0]
        for name in set(files.names(get_scratch_root(spark))) - existing_entries
    }
    assert remaining_prefixes - {"rdd"} == {"packing"}
    lengths = chunks.groupby("sequence_id")["length"].sum()
    assert lengths.max() <= 4096 and lengths.mean() == pytest.approx(4096, rel=0.02)


def test_empty_corpus_produces_no_chunks(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).collect() == []
