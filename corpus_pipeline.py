"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but
the last return input rows with the schema unchanged; mixing duplicates the rows it oversamples.
Edge cases are handled as documented by each stage's operator in `skytally.llm`.
"""

from pyspark.sql import DataFrame, SparkSession

from skytally.llm import exact_dedup, mixing, queries, simhash, toxicity
from skytally.llm.frames import settled
from skytally.storage.scratch import release, create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents' labels and drop the documents it predicts as toxic."""
    model = queries.train_toxicity_model(
        docs, queries.read_corpus(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text counts as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or oversample each source, including null, to its target share of the words."""
    weight_fn = mixing.cyclic_weights(queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, weight_fn, budget=1.0, max_epochs=queries.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, duplicates included, into sequences, one row per segment."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each result as Parquet.

    Once a result is written, the stage's input and its scratch tables are cleaned up.
    """
    docs = queries.read_corpus(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = settled(stage(spark, docs, sf_dir), f"{stage_dir}/rows")
        if previous_dir:
            release(previous_dir)
        previous_dir = stage_dir
    return docs
