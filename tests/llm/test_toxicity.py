import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytally.llm import queries, subword_training, subwords, toxicity, words
from tests.llm.corpora import create_df, make_edge_case_documents, prose, stored

# These insults mark the toxic examples in the synthetic test data.
INSULTS = ["blockhead", "nincompoop", "scoundrel"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_documents(count=400):
    labels = [(n, int(n % 5 == 0)) for n in range(100, 100 + count)]
    docs = [(n, f"{prose(n, 60)} {INSULTS[n % 3] * toxic}", "s") for n, toxic in labels]
    return docs, labels


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_documents()
    labels += [
        (None, 1),
        (1, None),
        (2, 0),
        (4, 0),
        (4, 0),
        (4, 1),
        (5, 0),
        (7, 9),
        (9999, 1),
    ]
    return toxicity.fit(
        create_df(spark, docs + make_edge_case_documents()),
        create_df(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize(
    "word", ["blockhead", "BLOCKHED!", "nincompooop", "sc0undrel", "s.coundrel"]
)
def test_unseen_misspellings_score_as_toxic(model, word):
    clean_text = prose(-1, 40)
    scores = model.probabilities(
        [clean_text.encode(), f"{clean_text} {word}".encode()], 2
    )
    assert scores[0] < 0.1 and scores[1] > 0.5


def test_learns_rare_insult_alongside_common_ones():
    docs, labels = make_labelled_documents(2000)
    texts = [text for _, text, _ in docs] + [
        f"{prose(-n, 60)} lickspittle" for n in range(3, 33)
    ]
    classes = np.array([toxic for _, toxic in labels] + [1] * 30)
    model = subword_training.train(
        [doc.encode() for doc in texts], classes, np.ones(len(texts))
    )
    clean_text = prose(5000, 60)
    scores = model.probabilities(
        [clean_text.encode(), f"{clean_text} lickspittle".encode()], 2
    )
    assert scores[0] < 0.1 and scores[1] > 0.5


@pytest.mark.parametrize("group_bytes", [9, 1 << 20])
def test_score_is_max_softmax_over_mean_pooled_windows(model, monkeypatch, group_bytes):
    def score_window(window):
        buckets = np.concatenate(
            [batch_buckets for _, batch_buckets in model.subwords.of(pa.array(window))]
        )
        mean_embedding = sum(
            embeddings.get(bucket, np.zeros(8)) for bucket in buckets
        ) / len(buckets)
        exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
        return exp_logits[1] / exp_logits.sum()

    monkeypatch.setattr(words, "PORTION_BYTES", group_bytes)
    monkeypatch.setattr(words, "GROUP_BYTES", group_bytes)
    embeddings = dict(zip(model.buckets, model.embeddings))
    window_size = model.subwords.window_words
    texts = [
        f"{prose(-2, 500)} scoundrel",
        prose(-3, 40),
        "ba  scou",
        f" \n{prose(-4, 9)} drel ba",
    ]
    expected = [
        max(
            score_window(tokens[offset : offset + window_size])
            for offset in range(max(len(tokens) - window_size, 0) + 1)
        )
        for tokens in map(str.split, texts)
    ]
    assert model.probabilities(map(str.encode, texts), 4) == pytest.approx(
        expected, rel=1e-4
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sparse_entries = rng.integers(0, 6, 30), rng.integers(0, 9, 30), rng.random(30)
    bags = subword_training.SubwordBags((6, 9), *sparse_entries)
    loss_args = bags, rng.random(6), np.arange(6) % 2, rng.random(6), 0.02
    parameters = [rng.normal(size=shape) for shape in ((9, 3), (3, 2), (2,))]
    loss, gradients = subword_training.loss_and_gradients(*parameters, *loss_args)
    for values, gradient in zip(parameters, gradients):
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            perturbed_loss, _ = subword_training.loss_and_gradients(
                *parameters, *loss_args
            )
            values[index] -= 1e-7
            assert (perturbed_loss - loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_every_training_bucket_has_nonzero_embedding(model):
    training_words = pa.array(
        {word for _, text, _ in make_labelled_documents()[0] for word in text.split()}
    )
    buckets = np.concatenate(
        [batch_buckets for _, batch_buckets in model.subwords.of(training_words)]
    )
    assert np.isin(buckets, model.buckets[model.embeddings.any(axis=1)]).all()


def test_subwords_are_independent_of_batch_boundaries(monkeypatch):
    def collect_word_bucket_pairs():
        tokens = pa.array(["", "a", "...", "Word,", "l" + "o" * 50 + "ng"])
        return sorted(
            pair
            for batch in subwords.SubwordConfig().of(tokens)
            for pair in zip(*batch)
        )

    expected = collect_word_bucket_pairs()
    assert np.bincount([word_index for word_index, _ in expected]).tolist() == [
        0,
        1,
        0,
        4 + 3 + 2 + 1,
        206,
    ]
    monkeypatch.setattr(subwords, "CHARACTERS_AT_ONCE", 7)
    assert collect_word_bucket_pairs() == expected


def test_filter_scans_full_text_and_keeps_edge_case_rows(spark, model):
    toxic_suffix_row = (50, f"{prose(0, 120_000)} scoundrel", "s")
    docs = create_df(spark, [*make_edge_case_documents(), toxic_suffix_row])
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [
        row[0] for row in make_edge_case_documents()
    ]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_always_predicts_that_class(spark, label):
    docs, labels = make_labelled_documents(20)
    model = toxicity.fit(
        create_df(spark, docs),
        create_df(spark, [(n, label) for n, _ in labels], LABELS_SCHEMA),
    )
    assert model.probabilities([b"", b"anything"], 2) == pytest.approx(
        [label] * 2, abs=1e-3
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    docs, labels = make_labelled_documents(100)
    flipped_labels = [
        (n, toxic ^ (zlib.crc32(b"%d" % n) % 5 == 0)) for n, toxic in labels
    ]
    first, second = (
        queries.train_toxicity_model(
            create_df(spark, docs), create_df(spark, label_rows, LABELS_SCHEMA)
        )
        for label_rows in (labels, flipped_labels)
    )
    assert np.array_equal(first.embeddings, second.embeddings)


def test_held_out_accuracy_on_sample_tables_with_and_without_clean_padding(
    spark, larger, monkeypatch
):
    models, original_fit = [], toxicity.fit
    monkeypatch.setattr(
        toxicity, "fit", lambda *dfs: models.append(original_fit(*dfs)) or models[0]
    )
    scored_rows = (
        queries.toxicity_scores(spark, larger).filter(F.col("held_out")).collect()
    )
    true_labels = dict(stored(larger, "labels", "doc_id", "toxic"))
    ids, actual, predicted = np.array(
        [
            (row.doc_id, true_labels[row.doc_id], row.predicted)
            for row in scored_rows
            if row.doc_id in true_labels
        ]
    ).T
    assert predicted[actual == 1].mean() > 0.9 and predicted[actual == 0].mean() < 0.02

    texts = dict(stored(larger, "documents", "doc_id", "text"))
    clean_words = " ".join(
        texts[doc_id] for doc_id in sorted(ids[actual + predicted == 0])
    ).split()[:20_000]
    padded_texts = [
        " ".join([texts[doc_id], *clean_words]).encode() for doc_id in ids[actual == 1]
    ]
    clean_score, *scores = models[0].probabilities(
        [" ".join(clean_words).encode(), *padded_texts], len(padded_texts) + 1
    )
    assert clean_score < 0.5 and np.mean(np.array(scores) >= 0.5) > 0.9
