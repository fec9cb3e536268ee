import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingloom.llm import queries
from ratingloom.llm.attention import GatedAttention
from ratingloom.llm.quality_classifier import QualityClassifier
from tests.llm.corpus import generate_text
from tests.support import collect_sorted

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed, n_passages, corrupt_index):
    """Generate text and corrupt the passage at `corrupt_index`, if there is one."""
    passages = [generate_text((seed, i).__repr__(), 64) for i in range(n_passages)]
    return " ".join(
        passage.replace(" ", "$$ ") if i == corrupt_index else passage
        for i, passage in enumerate(passages)
    )


def test_held_out_accuracy(spark, small_dir):
    scores = queries.quality_scores(spark, small_dir)
    held_out = (
        scores.where("held_out")
        .join(queries.read(spark, small_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.95
    assert (held_out.predicted == (held_out.score >= 0.7)).all()
    assert scores.count() == queries.read(spark, small_dir).count()


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels = queries.read(spark, tiny_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read(spark, tiny_dir).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted(queries.quality_scores(spark, tiny_dir))


def test_attention_finds_corrupted_passage_in_long_text(
    spark, documents, frame, tmp_path
):
    docs = documents(
        [generate_corrupted_text(seed, 6, seed % 12) for seed in range(120)]
    )
    labels = frame(LABEL_SCHEMA, *[(seed, int(seed % 12 >= 6)) for seed in range(120)])
    QualityClassifier.fit(docs, labels, max_documents=100, max_passages=500).save(
        spark, str(tmp_path / "model.json")
    )
    classifier = QualityClassifier.load(spark, str(tmp_path / "model.json"))
    corrupted, clean = (
        classifier.score(
            documents(
                [
                    generate_corrupted_text(500, 30, 28),
                    generate_corrupted_text(501, 30, None),
                ]
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (corrupted.n_passages, corrupted.key_passage) == (30, 28)
    assert corrupted.score < 0.3
    assert clean.score > 0.9


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 4))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    network = GatedAttention.fit(instances, bag_sizes, labels, steps=10, seed=0)

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - network.forward(instances, bag_sizes).scores)
        ).mean()

    for name, gradient in network.gradients(instances, bag_sizes, labels).items():
        base_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        network.weights[name] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-15
        )


def test_edge_case_rows(odd_docs, frame):
    labels = frame(
        LABEL_SCHEMA,
        (1, 0),
        (2, 0),
        (7, 1),
        (8, 0),
        (9, 1),
        (9, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (99, 0),
    )
    scored = QualityClassifier.fit(odd_docs, labels, steps=50).score(odd_docs)
    assert collect_sorted(
        scored.drop("score", "n_passages", "key_passage")
    ) == collect_sorted(odd_docs)
    scores = dict(collect_sorted(scored.where("doc_id IS NOT NULL"), "doc_id", "score"))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == pytest.approx(scores[3])
    assert scores[3] < 0.5 < scores[10]


def test_empty_training_set(documents, frame):
    classifier = QualityClassifier.fit(documents([]), frame(LABEL_SCHEMA))
    assert classifier.score(documents([])).isEmpty()
    assert collect_sorted(classifier.score(documents(["text", None])), "score") == [
        (0.5,),
        (0.5,),
    ]
