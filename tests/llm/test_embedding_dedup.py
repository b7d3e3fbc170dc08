import numpy as np

from casetally.llm.binary_codes import fit_codebook, learn_rotation
from casetally.llm.embedding_dedup import near_duplicate_classes
from casetally.llm.vectors import l2_normalize
from tests.llm.corpora import reference_components
from tests.llm.embeddings import INVALID_EMBEDDINGS, make_embeddings


def rotate_to_cosine(vectors, cosine, rng):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1000, 8)) * np.arange(1, 9)
    learned_rotation = learn_rotation(vectors, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((8, 8)))[0]
    assert np.allclose(learned_rotation @ learned_rotation.T, np.eye(8))
    assert (
        np.abs(vectors @ learned_rotation).mean()
        > np.abs(vectors @ random_rotation).mean()
    )


def test_binary_codes_are_balanced_for_nonzero_mean_vectors():
    vectors = np.random.default_rng(0).standard_normal((2000, 32)) + 0.4
    bit_means = fit_codebook(vectors, 0.9, 0.99, key_bits=8).bits(vectors).mean(axis=0)
    assert np.all(np.abs(bit_means - 0.5) < 0.06)


def test_matches_brute_force_on_clusters_and_exact_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((1500, 48)))
    vectors[0::5] = rotate_to_cosine(np.tile(vectors[0], (300, 1)), 0.995, rng)
    vectors[1::5] = vectors[0]
    vectors[2::5] = rotate_to_cosine(vectors[3::5], 0.98, rng)
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in components.items()
    ]
    vectors[2::5] *= 1e200
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    assert (
        sorted(near_duplicate_classes(df, bucket_size=16, block_size=64).collect())
        == expected
    )


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.standard_normal((1000, 64)))
    above = rotate_to_cosine(originals[:500], 0.90001, rng)
    below = rotate_to_cosine(originals[500:], 0.89999, rng)
    vectors = [*originals, *above, *below]
    df = make_embeddings(spark, enumerate(np.array(vectors).tolist()))
    link_counts = [
        row.n_links
        for row in sorted(near_duplicate_classes(df, bucket_size=8).collect())
    ]
    assert 0.97 <= np.mean(link_counts[:500]) <= 1
    assert sum(link_counts[500:1000]) == 0


def test_invalid_embeddings_are_returned_as_singletons(spark):
    rows = [
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (2, [5.0]),
        (1, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    result_df = near_duplicate_classes(
        make_embeddings(spark, [*rows, *enumerate(INVALID_EMBEDDINGS * 2, 10)])
    )
    singletons = [(node, 0, node, True) for node in range(10, 22)]
    assert sorted(result_df.collect()) == [
        (1, 0, 1, True),
        (2, 1, 2, True),
        (3, 1, 2, False),
        *singletons,
    ]


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(make_embeddings(spark, [])).collect() == []
